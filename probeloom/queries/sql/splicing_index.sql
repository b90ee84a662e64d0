SELECT transcript_cluster, probeset, sample,
       if(abs(COLUMNS(* EXCLUDE (transcript_cluster, probeset, sample))) < 1e-9, 0,
          COLUMNS(* EXCLUDE (transcript_cluster, probeset, sample)))
FROM (
    SELECT transcript_cluster, probeset, sample, c.value AS cluster_value, p.value AS probeset_value,
           p.value - c.value AS splicing_index
    FROM (SELECT DISTINCT transcript_cluster, probeset, sample FROM normalized_probes)
    JOIN ({{summarize_transcript}}) c USING (transcript_cluster, sample)
    JOIN ({{summarize_probeset}}) p USING (probeset, sample)
)
