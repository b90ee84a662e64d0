WITH corrected AS (
    SELECT sample, probe, probeset AS target, intensity_value FROM corrected_probesets
)
SELECT target AS probeset, sample, value FROM ({{expression_of_corrected}})
