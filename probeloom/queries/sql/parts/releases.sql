SELECT transcript_cluster, sample, released_at, text, number,
       CASE WHEN isfinite(number) THEN number END AS value
FROM (
    SELECT DISTINCT transcript_cluster, sample, released_at, trim(value, ' ') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN try_cast(text AS DOUBLE) END AS number
    FROM expression_archive
)
