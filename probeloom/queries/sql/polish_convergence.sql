SELECT level, target, count(DISTINCT sample) AS n_samples, max(col) + 1 AS n_columns,
       iterations AS rounds, converged, if(residual_sum < 1e-9, 0, residual_sum) AS residual_sum
FROM (
    SELECT 'transcript_cluster' AS level, * FROM ({{polished_transcripts}})
    UNION ALL
    SELECT 'probeset', * FROM ({{polished_probesets}})
)
GROUP BY ALL
