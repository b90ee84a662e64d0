WITH probes AS (SELECT probeset AS target, * FROM normalized_probes)
FROM ({{polished_probes}})
