WITH sets AS (
    SELECT fsetid FROM pmfeature UNION SELECT fsetid FROM featureset UNION SELECT fsetid FROM core_mps
), issues AS (
    SELECT fsetid, 'unlisted' AS issue FROM sets ANTI JOIN featureset USING (fsetid)
    UNION ALL
    SELECT fsetid, 'no_probes' FROM sets ANTI JOIN pmfeature USING (fsetid)
    UNION ALL
    SELECT fsetid, 'unnamed' FROM featureset WHERE man_fsetid IS NULL
    UNION ALL
    SELECT fsetid, 'shared_name' FROM featureset WHERE man_fsetid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY man_fsetid) > 1
    UNION ALL
    SELECT fsetid, 'no_cluster' FROM sets
    WHERE fsetid NOT IN (SELECT fsetid FROM core_mps WHERE transcript_cluster_id IS NOT NULL)
    UNION ALL
    SELECT fsetid, 'several_clusters' FROM core_mps
    GROUP BY fsetid HAVING count(DISTINCT transcript_cluster_id) > 1
)
SELECT fsetid, issue, count(DISTINCT fid) AS n_probes
FROM issues LEFT JOIN pmfeature USING (fsetid) GROUP BY fsetid, issue
