SELECT transcript_cluster, sample, batch,
       CASE WHEN count(batch) OVER together < 2 THEN value
            ELSE value - avg(value) OVER together + avg(value) OVER (PARTITION BY transcript_cluster)
       END AS adjusted_value
FROM ({{current_values}}) LEFT JOIN sample_sheet USING (sample)
WINDOW together AS (PARTITION BY transcript_cluster, batch)
