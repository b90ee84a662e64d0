WITH cells AS (
    SELECT transcript_cluster AS target, sample, probe, log2(normalized_intensity_value) AS x,
           probe || '#' || row_number() OVER (
               PARTITION BY transcript_cluster, sample, probe ORDER BY normalized_intensity_value
           ) AS col
    FROM normalized_probes
    WHERE isfinite(normalized_intensity_value) AND normalized_intensity_value > 0
), limits AS ({{usual_limits}})
SELECT DISTINCT target AS transcript_cluster, sample, row_total + column_center AS value
FROM ({{polished_cells}})
