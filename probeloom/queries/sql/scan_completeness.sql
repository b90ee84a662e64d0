WITH cells AS (
    SELECT cel_path, probe, intensity, count(*) AS copies,
           probe IN (SELECT fid FROM pmfeature) AS expected
    FROM raw_intensities GROUP BY cel_path, probe, intensity
)
SELECT cel_path, count(*) AS n_cells, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (NOT expected) AS n_unannotated,
       (SELECT count(DISTINCT probe) FROM cells WHERE expected)
           - count(*) FILTER (expected) AS n_missing,
       count(*) FILTER (expected AND isfinite(intensity) IS NOT TRUE) AS n_unreadable,
       count(*) FILTER (expected AND isfinite(intensity) AND intensity >= 65535) AS n_saturated
FROM cells GROUP BY cel_path
