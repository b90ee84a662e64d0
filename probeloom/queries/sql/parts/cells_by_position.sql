-- Matrix cells of probes(target, sample, probe, normalized_intensity_value); gaps have no x.
SELECT *, row_number() OVER (PARTITION BY target, sample ORDER BY probe, x NULLS LAST) - 1 AS col
FROM (
    SELECT target, sample, probe, CASE WHEN isfinite(v) AND v > 0 THEN log2(v) END AS x
    FROM (SELECT *, normalized_intensity_value AS v FROM probes)
)
