SELECT sample, n_clusters,
       if(abs(COLUMNS(* EXCLUDE (sample, n_clusters))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (sample, n_clusters)))
FROM (
    SELECT sample, count(*) AS n_clusters, median(deviation) AS rle_median,
           quantile_cont(deviation, 0.75) - quantile_cont(deviation, 0.25) AS rle_iqr
    FROM (
        SELECT sample, value - median(value) OVER (PARTITION BY transcript_cluster) AS deviation
        FROM ({{current_values}})
    )
    GROUP BY sample
)
