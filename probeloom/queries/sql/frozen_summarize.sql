WITH means AS (
    SELECT transcript_cluster AS target, sample, probe, probe AS col,
           coalesce(is_reference, false) AS known, avg(log2(normalized_intensity_value)) AS x
    FROM normalized_probes LEFT JOIN sample_sheet USING (sample)
    WHERE isfinite(normalized_intensity_value) AND normalized_intensity_value > 0 GROUP BY ALL
), cells AS (FROM means WHERE known), limits AS ({{usual_limits}}),
effects AS (
    SELECT DISTINCT target, probe, column_total - column_center AS effect FROM ({{polished_cells}})
)
SELECT target AS transcript_cluster, sample, count(*) AS n_probes, median(x - effect) AS value
FROM means JOIN effects USING (target, probe) WHERE NOT known GROUP BY target, sample
