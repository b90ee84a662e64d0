-- Quantile normalization of corrected(sample, probe, target, intensity_value).
SELECT *, avg(intensity_value) OVER (PARTITION BY rank_no) AS normalized_intensity_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sample ORDER BY intensity_value NULLS FIRST, probe, target
    ) AS rank_no
    FROM corrected
)
