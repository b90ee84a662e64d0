WITH corrected AS (SELECT *, transcript_cluster AS target FROM corrected_transcripts)
SELECT rank_no, count(*) AS n_samples, count(intensity_value) AS n_values,
       avg(intensity_value) AS mean_intensity
FROM ({{normalized_rows}}) GROUP BY rank_no
