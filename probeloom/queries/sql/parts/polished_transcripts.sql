WITH probes AS (SELECT transcript_cluster AS target, * FROM normalized_probes)
FROM ({{polished_probes}})
