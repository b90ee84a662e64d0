SELECT transcript_cluster, column_no, probe, n_values,
       if(abs(COLUMNS(* EXCLUDE (transcript_cluster, column_no, probe, n_values))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (transcript_cluster, column_no, probe, n_values)))
FROM (
    SELECT target AS transcript_cluster, col AS column_no, min(probe) AS probe,
           count(residual) AS n_values, max(column_total - column_center) AS probe_effect
    FROM ({{polished_transcripts}}) GROUP BY target, col
)
