-- Normalization and polish of corrected(sample, probe, target, intensity_value).
WITH probes AS ({{normalized_rows}})
SELECT DISTINCT target, sample, row_total + column_center AS value FROM ({{polished_probes}})
