WITH corrected AS (SELECT *, transcript_cluster AS target FROM corrected_transcripts)
SELECT sample, probe, transcript_cluster, normalized_intensity_value FROM ({{normalized_rows}})
