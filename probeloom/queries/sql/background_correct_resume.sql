SELECT cel_path, CASE WHEN is_reference THEN 'skipped' ELSE 'corrected' END AS action,
       count(*) AS n_rows, avg(intensity_value) AS mean_intensity
FROM ({{stream_background_correct}}) LEFT JOIN sample_sheet USING (sample) GROUP BY ALL
