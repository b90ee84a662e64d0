SELECT transcript_cluster, sample, value, released_at FROM ({{upsert_expression_releases}})
