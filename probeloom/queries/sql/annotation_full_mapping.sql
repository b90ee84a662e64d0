FROM ({{routes}})
UNION
SELECT NULL, NULL, transcript_cluster_id FROM core_mps
WHERE fsetid IN (SELECT fsetid FROM pmfeature) AND fsetid NOT IN (SELECT fsetid FROM featureset)
