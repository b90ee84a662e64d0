-- All stages for annotation(probe, target), with one scan per sample.
WITH corrected AS (
    FROM ({{corrected_readings}})
    WHERE cel_path IN (SELECT min(cel_path) FROM ({{readings}}) GROUP BY sample)
)
FROM ({{expression_of_corrected}})
