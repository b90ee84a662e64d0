SELECT transcript_cluster, sample, column_no, probe,
       if(abs(COLUMNS(* EXCLUDE (transcript_cluster, sample, column_no, probe))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (transcript_cluster, sample, column_no, probe)))
FROM (
    SELECT target AS transcript_cluster, sample, col AS column_no, probe,
           CASE WHEN residual IS NOT NULL THEN row_total + column_total END AS fitted,
           residual
    FROM ({{polished_transcripts}})
)
