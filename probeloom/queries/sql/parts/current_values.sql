SELECT transcript_cluster, sample, value FROM ({{stream_expression_upsert}}) WHERE value IS NOT NULL
