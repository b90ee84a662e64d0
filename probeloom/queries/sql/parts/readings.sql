SELECT DISTINCT cel_path, string_split(cel_path, '/')[-1] AS sample, probe, intensity, scanned_at
FROM raw_intensities
