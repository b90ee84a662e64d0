-- Corrected readings for annotation(probe, target). Phi / phi comes from its power series near
-- zero and from Laplace's continued fraction in the lower tail.
WITH annotated AS (
    FROM ({{readings}}) JOIN annotation USING (probe)
), scores AS (
    SELECT DISTINCT cel_path, intensity, sigma, (intensity - mu - alpha * sigma * sigma) / sigma AS z
    FROM annotated JOIN ({{background_model}}) USING (cel_path) WHERE isfinite(intensity)
), signals AS (
    SELECT cel_path, intensity, sigma * CASE
        WHEN z > 9 THEN z
        WHEN z < -3 THEN list_reduce(range(120, 0, -1)::DOUBLE[], lambda rest, k: k / (rest - z))
        ELSE z + 1 / (sqrt(pi() / 2) * exp(z * z / 2) + z * list_reduce(
            range(301, 1, -2)::DOUBLE[], lambda rest, k: 1 + rest * z * z / k))
    END AS intensity_value
    FROM scores
)
SELECT cel_path, sample, probe, target, intensity_value
FROM annotated LEFT JOIN signals USING (cel_path, intensity)
