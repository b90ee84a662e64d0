WITH corrected AS (SELECT *, probeset AS target FROM corrected_probesets)
SELECT rank_no, count(*) AS n_samples, avg(intensity_value) AS mean_intensity
FROM ({{normalized_rows}}) GROUP BY rank_no
