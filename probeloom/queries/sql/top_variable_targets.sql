SELECT tissue,
       row_number() OVER (
           PARTITION BY tissue ORDER BY round(var_samp(value), 10) DESC, transcript_cluster
       )::INTEGER AS variance_rank,
       transcript_cluster, count(*) AS n_samples, avg(value) AS mean_value,
       var_samp(value) AS variance
FROM ({{current_values}}) JOIN sample_sheet USING (sample) WHERE tissue IS NOT NULL
GROUP BY tissue, transcript_cluster HAVING count(*) > 1 QUALIFY variance_rank <= 20
