WITH corrected AS (
    SELECT sample, probe, transcript_cluster AS target, intensity_value FROM corrected_transcripts
)
SELECT target AS transcript_cluster, sample, value FROM ({{expression_of_corrected}})
