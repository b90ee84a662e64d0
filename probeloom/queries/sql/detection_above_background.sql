WITH finite AS (
    FROM ({{readings}}) WHERE isfinite(intensity)
), members AS (
    SELECT DISTINCT fid AS probe, man_fsetid AS probeset, set_type
    FROM pmfeature JOIN featureset USING (fsetid)
), tested AS (
    SELECT cel_path, probe,
           (1 + sum(control) OVER (PARTITION BY cel_path ORDER BY intensity DESC))
               / (1 + sum(control) OVER (PARTITION BY cel_path)) AS p
    FROM (
        SELECT *, (probe IN (SELECT probe FROM members WHERE set_type = 'background'))::INT AS control
        FROM finite
    )
)
SELECT cel_path, probeset, count(*) AS n_probes, count(*) FILTER (p <= 0.05) AS n_detected,
       median(p) AS median_p
FROM tested JOIN members USING (probe) WHERE set_type = 'main' AND probeset IS NOT NULL GROUP BY ALL
