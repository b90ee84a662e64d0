SELECT cel_path, tile_x, tile_y, n_probes,
       if(abs(COLUMNS(* EXCLUDE (cel_path, tile_x, tile_y, n_probes))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (cel_path, tile_x, tile_y, n_probes)))
FROM (
    WITH tiles AS (
        SELECT DISTINCT fid AS probe, floor(x / 10)::INTEGER AS tile_x, floor(y / 10)::INTEGER AS tile_y
        FROM pmfeature WHERE x IS NOT NULL AND y IS NOT NULL
    ), excesses AS (
        SELECT cel_path, probe,
               log2(intensity) - median(log2(intensity)) OVER (PARTITION BY probe) AS excess
        FROM ({{readings}}) SEMI JOIN tiles USING (probe) WHERE isfinite(intensity) AND intensity > 0
    )
    SELECT cel_path, tile_x, tile_y, count(*) AS n_probes, median(deviation) AS median_deviation
    FROM (SELECT *, excess - median(excess) OVER (PARTITION BY cel_path) AS deviation FROM excesses)
    JOIN tiles USING (probe) GROUP BY ALL
)
