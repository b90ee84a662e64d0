SELECT sample, n_probes,
       if(abs(COLUMNS(* EXCLUDE (sample, n_probes))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (sample, n_probes)))
FROM (
    WITH logs AS (
        SELECT sample, probe, avg(log2(intensity_value)) AS y FROM corrected_probesets
        WHERE isfinite(intensity_value) AND intensity_value > 0 GROUP BY ALL
    ), points AS (
        SELECT sample, median(y) OVER (PARTITION BY probe) AS r, y - r AS m, (y + r) / 2 AS a FROM logs
    )
    SELECT sample, count(*) AS n_probes, median(m) AS m_median,
           quantile_cont(m, 0.75) - quantile_cont(m, 0.25) AS m_iqr,
           CASE WHEN min(a) < max(a) THEN regr_slope(m, a) END AS slope
    FROM points GROUP BY sample
)
