WITH arrays AS (
    SELECT sample, count(*) AS n_rows, count(DISTINCT probe) AS n_probes,
           count(DISTINCT transcript_cluster) AS n_targets,
           count(*) - count(DISTINCT (probe, transcript_cluster)) AS n_repeats,
           count(*) - count(intensity_value) AS n_null,
           count(*) FILTER (NOT isfinite(intensity_value)) AS n_not_finite,
           count(*) FILTER (isfinite(intensity_value) AND intensity_value <= 0) AS n_not_positive
    FROM corrected_transcripts GROUP BY sample
), usual AS (
    SELECT n_rows FROM arrays GROUP BY n_rows ORDER BY count(*) DESC, n_rows DESC LIMIT 1
)
SELECT *, (FROM usual) AS usual_rows,
       n_rows = (FROM usual) AND n_null + n_not_finite + n_not_positive = 0 AS ok
FROM arrays
