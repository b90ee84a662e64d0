WITH annotation AS ({{transcript_annotation}})
SELECT cel_path, sample, probe, target AS transcript_cluster, intensity_value
FROM ({{corrected_readings}})
