WITH probes AS (SELECT transcript_cluster AS target, * FROM normalized_probes),
lists AS (
    SELECT target, sample, max(count(*)) OVER (PARTITION BY target) AS n_columns,
           list(probe ORDER BY col) AS probes, list(x ORDER BY col) AS logs
    FROM ({{cells_by_position}}) GROUP BY target, sample
)
SELECT target AS transcript_cluster, sample, n_columns, probes,
       list_resize(logs, n_columns) AS log2_values
FROM lists
