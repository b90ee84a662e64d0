-- The density mode of subset(cel_path, x), by scoring every grid point that a value reaches.
WITH spread AS (
    SELECT cel_path, min(x) AS low, max(x) AS high,
           0.9 * least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34)
               * pow(count(*), -0.2) AS h
    FROM subset GROUP BY cel_path HAVING count(*) > 1
), grid AS (
    SELECT cel_path, h, low - 3 * h AS origin, (high - low + 6 * h) / 16383 AS step
    FROM spread WHERE h > 1e-12 * abs(high)
), reached AS (
    SELECT cel_path, h, origin, step, x, n,
           unnest(generate_series(greatest(floor((x - origin - 2.24 * h) / step), 0)::BIGINT,
                                  least(ceil((x - origin + 2.24 * h) / step), 16383)::BIGINT)) AS i
    FROM (SELECT cel_path, x, count(*) AS n FROM subset GROUP BY ALL) JOIN grid USING (cel_path)
), scored AS (
    SELECT cel_path, origin + i * step AS t,
           sum(n * greatest(0, 5 - pow((origin + i * step - x) / h, 2))) AS score
    FROM reached GROUP BY cel_path, origin, step, i
)
SELECT cel_path, min(t) AS mode
FROM (FROM scored QUALIFY score >= max(score) OVER (PARTITION BY cel_path) * (1 - 1e-14))
GROUP BY cel_path
