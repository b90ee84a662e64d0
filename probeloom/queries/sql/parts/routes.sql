-- The distinct ways in which a probe reaches a probeset and a cluster.
SELECT DISTINCT fid AS probe, man_fsetid AS probeset, transcript_cluster_id AS transcript_cluster
FROM pmfeature JOIN featureset USING (fsetid) LEFT JOIN core_mps USING (fsetid)
