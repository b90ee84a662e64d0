SELECT probe, transcript_cluster AS target FROM ({{routes}}) WHERE transcript_cluster IS NOT NULL
