SELECT transcript_cluster, sample, value, min(released_at) OVER pair AS first_released_at,
       released_at, count(*) OVER pair AS n_releases
FROM ({{releases}})
WINDOW pair AS (PARTITION BY transcript_cluster, sample)
QUALIFY released_at = max(released_at) OVER pair
