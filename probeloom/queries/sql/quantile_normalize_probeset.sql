WITH corrected AS (SELECT *, probeset AS target FROM corrected_probesets)
SELECT sample, probe, probeset, normalized_intensity_value FROM ({{normalized_rows}})
