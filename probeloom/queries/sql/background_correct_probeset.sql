WITH annotation AS ({{probeset_annotation}})
SELECT sample, probe, target AS probeset, intensity_value FROM ({{corrected_readings}})
