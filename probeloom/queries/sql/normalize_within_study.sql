WITH corrected AS (SELECT *, transcript_cluster AS target FROM corrected_transcripts)
SELECT study, sample, probe, transcript_cluster,
       avg(intensity_value) OVER (PARTITION BY study, rank_no) AS normalized_intensity_value
FROM ({{normalized_rows}}) LEFT JOIN sample_sheet USING (sample)
