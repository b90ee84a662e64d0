SELECT transcript_cluster, sample,
       if(abs(COLUMNS(* EXCLUDE (transcript_cluster, sample))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (transcript_cluster, sample)))
FROM (
    SELECT DISTINCT target AS transcript_cluster, sample, row_total - row_center AS sample_effect,
           row_center + column_center AS grand_effect
    FROM ({{polished_transcripts}})
)
