SELECT probe, count(DISTINCT probeset) AS n_probesets, count(transcript_cluster) AS n_transcript_rows,
       list_sort(list_distinct(list(transcript_cluster))) AS clusters
FROM ({{routes}}) GROUP BY probe HAVING n_probesets > 1 OR n_transcript_rows > 1
