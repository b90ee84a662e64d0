WITH corrected AS (SELECT *, probeset AS target FROM corrected_probesets)
SELECT rank_no,
       count(intensity_value) FILTER (is_reference) AS n_before,
       avg(intensity_value) FILTER (is_reference) AS mean_before,
       count(intensity_value) AS n_after, avg(intensity_value) AS mean_after
FROM ({{normalized_rows}}) LEFT JOIN sample_sheet USING (sample) GROUP BY rank_no
