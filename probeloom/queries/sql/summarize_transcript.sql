SELECT DISTINCT target AS transcript_cluster, sample, row_total + column_center AS value
FROM ({{polished_transcripts}})
