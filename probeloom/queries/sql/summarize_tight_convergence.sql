WITH probes AS (SELECT transcript_cluster AS target, * FROM normalized_probes),
cells AS ({{cells_by_position}}),
limits AS (SELECT 25 AS max_iterations, 0.0001::DOUBLE AS tolerance)
SELECT DISTINCT target AS transcript_cluster, sample, row_total + column_center AS value
FROM ({{polished_cells}})
