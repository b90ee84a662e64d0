WITH inputs AS (
    SELECT sample, probe, transcript_cluster AS target, intensity_value FROM corrected_transcripts
), repeats AS MATERIALIZED (
    SELECT sample FROM ({{duplicate_arrays}}) WHERE sample != first_sample
), screened AS MATERIALIZED (
    WITH corrected AS (FROM inputs ANTI JOIN repeats USING (sample)),
    probes AS ({{normalized_rows}})
    SELECT sample, if(median(abs(residual)) < 1e-9, 0, median(abs(residual))) AS spread
    FROM ({{polished_probes}}) WHERE residual IS NOT NULL GROUP BY sample
), sound AS MATERIALIZED (
    SELECT sample FROM screened
    QUALIFY spread <= 1e-9
        + 2.5 * quantile_cont(spread, 0.75) OVER () - 1.5 * quantile_cont(spread, 0.25) OVER ()
), rerun AS MATERIALIZED (
    WITH corrected AS (FROM inputs SEMI JOIN sound USING (sample))
    FROM ({{expression_of_corrected}})
)
SELECT target AS transcript_cluster, sample,
       CASE WHEN sample IN (FROM repeats) THEN 'duplicate'
            WHEN sample IN (FROM sound) THEN 'kept' ELSE 'outlier' END AS status,
       value
FROM (SELECT DISTINCT target, sample FROM inputs) LEFT JOIN rerun USING (target, sample)
