WITH ranked AS ({{rank_within_array}}),
means AS (SELECT rank_first AS k, avg(intensity_value) AS mean FROM ranked GROUP BY k)
SELECT sample, probe, transcript_cluster, (below.mean + above.mean) / 2 AS normalized_intensity_value
FROM ranked
JOIN means below ON below.k = floor(rank_average)
JOIN means above ON above.k = ceil(rank_average)
