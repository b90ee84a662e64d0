WITH ranked AS ({{rank_within_array}}),
means AS (SELECT rank_first AS k, avg(intensity_value) AS mean FROM ranked GROUP BY k)
SELECT sample, probe, transcript_cluster, mean AS normalized_intensity_value
FROM ranked JOIN means ON k = rank_dense
