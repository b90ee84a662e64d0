-- The usual polish of probes(target, sample, probe, normalized_intensity_value).
WITH cells AS ({{cells_by_position}}), limits AS ({{usual_limits}})
FROM ({{polished_cells}})
