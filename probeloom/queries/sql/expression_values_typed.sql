SELECT transcript_cluster, sample, released_at, value,
       CASE
           WHEN coalesce(text, '') IN ('', 'NA') THEN 'missing'
           WHEN text IN ('NaN', 'Infinity', '-Infinity') OR isinf(number) THEN 'not_finite'
           WHEN number IS NULL THEN 'malformed'
           ELSE 'ok'
       END AS status
FROM ({{releases}})
