SELECT make_timestamp(epoch_us(scanned_at))::DATE AS scan_day, count(DISTINCT cel_path) AS n_arrays,
       count(*) AS n_cells, count(*) FILTER (isfinite(intensity) IS NOT TRUE) AS n_unreadable,
       count(*) FILTER (isfinite(intensity) AND intensity >= 65535) AS n_saturated,
       avg(intensity) FILTER (isfinite(intensity)) AS mean_intensity
FROM ({{readings}}) WHERE scanned_at IS NOT NULL GROUP BY scan_day
