WITH expression AS ({{current_values}}),
places AS (
    SELECT transcript_cluster, unnest((SELECT list(DISTINCT sample) FROM expression)) AS sample
    FROM (SELECT DISTINCT transcript_cluster FROM expression)
)
SELECT transcript_cluster, count(value) AS n_values, list(value ORDER BY sample) AS sample_values
FROM places LEFT JOIN expression USING (transcript_cluster, sample) GROUP BY transcript_cluster
