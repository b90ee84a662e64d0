SELECT cel_path, n_values,
       if(abs(COLUMNS(* EXCLUDE (cel_path, n_values))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (cel_path, n_values)))
FROM (
    SELECT cel_path, count(x) AS n_values, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
           median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum, avg(x) AS mean,
           stddev_samp(x) AS deviation
    FROM (
        SELECT cel_path, CASE WHEN isfinite(intensity) AND intensity > 0 THEN log2(intensity) END AS x
        FROM ({{readings}})
    )
    GROUP BY cel_path
)
