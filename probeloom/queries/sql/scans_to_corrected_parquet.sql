FROM (
    SELECT regexp_replace(sample, '\.CEL\.gz$', '') || '.background_corrected.parquet' AS output_name,
           cel_path, count(*) AS n_rows, count(DISTINCT transcript_cluster) AS n_targets,
           count(*) - count(intensity_value) AS n_null, avg(intensity_value) AS mean_intensity
    FROM ({{stream_background_correct}}) GROUP BY ALL
)
QUALIFY cel_path = min(cel_path) OVER (PARTITION BY output_name)
