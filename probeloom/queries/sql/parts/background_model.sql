-- Background parameters of annotated(cel_path, intensity).
WITH finite AS (
    SELECT cel_path, intensity AS x FROM annotated WHERE isfinite(intensity)
), peaks AS (
    WITH subset AS (FROM finite)
    SELECT cel_path, mode AS peak FROM ({{modes}})
), mus AS (
    WITH subset AS (SELECT cel_path, x FROM finite JOIN peaks USING (cel_path) WHERE x < peak)
    SELECT cel_path, mode AS mu FROM ({{modes}})
), alphas AS (
    WITH subset AS (
        SELECT cel_path, finite.x - mu AS x FROM finite JOIN mus USING (cel_path) WHERE finite.x > mu
    )
    SELECT cel_path, 1 / mode AS alpha FROM ({{modes}}) WHERE mode > 0
), sigmas AS (
    SELECT cel_path, sqrt(2 * sum(pow(x - mu, 2)) / nullif(count(*) - 1, 0)) AS sigma
    FROM finite JOIN mus USING (cel_path) WHERE x < mu GROUP BY cel_path
)
SELECT cel_path, n_values, peak, mu, sigma, alpha
FROM (SELECT cel_path, count(*) AS n_values FROM finite GROUP BY cel_path)
LEFT JOIN peaks USING (cel_path) LEFT JOIN mus USING (cel_path)
LEFT JOIN sigmas USING (cel_path) LEFT JOIN alphas USING (cel_path)
