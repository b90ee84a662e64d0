SELECT cel_path, floor(4 * log2(intensity))::INTEGER AS bin_no, count(*) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY cel_path) AS share
FROM ({{readings}})
WHERE isfinite(intensity) AND intensity > 0 AND probe IN (SELECT fid FROM pmfeature)
GROUP BY cel_path, bin_no
