SELECT sample, n_values,
       if(abs(COLUMNS(* EXCLUDE (sample, n_values))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (sample, n_values)))
FROM (
    WITH corrected AS (SELECT *, transcript_cluster AS target FROM corrected_transcripts),
    shifts AS (
        SELECT sample, log2(normalized_intensity_value / intensity_value) AS shift
        FROM ({{normalized_rows}})
        WHERE isfinite(intensity_value) AND intensity_value > 0
          AND isfinite(normalized_intensity_value) AND normalized_intensity_value > 0
    )
    SELECT sample, count(*) AS n_values, median(shift) AS median_shift,
           quantile_cont(shift, 0.75) - quantile_cont(shift, 0.25) AS shift_iqr,
           avg(abs(shift)) AS mean_abs_shift
    FROM shifts GROUP BY sample
)
