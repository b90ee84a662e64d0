WITH stacked AS (
    SELECT 'probeset' AS level, probeset AS target, sample, probe FROM normalized_probes
    UNION ALL
    SELECT 'transcript_cluster', transcript_cluster, sample, probe FROM normalized_probes
), targets AS (
    SELECT level, target, count(*) AS n_rows, count(DISTINCT sample) AS n_samples,
           count(DISTINCT probe) AS n_probes, max(length) AS n_columns
    FROM (SELECT *, count(*) OVER (PARTITION BY level, target, sample) AS length FROM stacked)
    GROUP BY level, target
)
SELECT *, n_rows / (SELECT count(*) FROM normalized_probes) AS row_share,
       rank() OVER (PARTITION BY level ORDER BY n_samples * n_columns DESC) AS size_rank
FROM targets
