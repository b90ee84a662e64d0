SELECT *, avg(rank_first) OVER (PARTITION BY sample, intensity_value) AS rank_average
FROM (
    SELECT sample, probe, transcript_cluster, intensity_value,
           row_number() OVER (
               PARTITION BY sample ORDER BY intensity_value, probe, transcript_cluster
           ) AS rank_first,
           dense_rank() OVER (PARTITION BY sample ORDER BY intensity_value) AS rank_dense
    FROM corrected_transcripts WHERE NOT isnan(intensity_value)
)
