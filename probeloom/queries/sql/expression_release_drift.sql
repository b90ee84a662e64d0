WITH released AS ({{releases}}),
steps AS (
    SELECT sample, released_at, count(value) AS n_later,
           lag(released_at) OVER history AS previous_released_at,
           lag(count(value)) OVER history AS n_earlier
    FROM released GROUP BY sample, released_at
    WINDOW history AS (PARTITION BY sample ORDER BY released_at)
)
SELECT steps.sample, steps.released_at, previous_released_at,
       count(later.value - earlier.value) AS n_shared,
       n_later - n_shared AS n_added, n_earlier - n_shared AS n_removed,
       avg(abs(later.value - earlier.value)) AS mean_abs_change,
       max(abs(later.value - earlier.value)) AS max_abs_change
FROM steps JOIN released later USING (sample, released_at)
LEFT JOIN released earlier
    ON earlier.sample = steps.sample AND earlier.released_at = previous_released_at
    AND earlier.transcript_cluster = later.transcript_cluster
WHERE previous_released_at IS NOT NULL
GROUP BY steps.sample, steps.released_at, previous_released_at, n_later, n_earlier
