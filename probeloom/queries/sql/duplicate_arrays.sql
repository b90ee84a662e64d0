WITH contents AS (
    SELECT sample, list_sort(list((probe, transcript_cluster, intensity_value))) AS content
    FROM (SELECT DISTINCT * FROM corrected_transcripts) GROUP BY sample
)
SELECT sample, min(sample) OVER copies AS first_sample, count(*) OVER copies AS n_copies
FROM contents WINDOW copies AS (PARTITION BY content) QUALIFY n_copies > 1
