WITH layouts AS (
    SELECT transcript_cluster, sample, list_sort(list(probe || '#' || occurrence)) AS layout
    FROM (
        SELECT *, row_number() OVER (PARTITION BY transcript_cluster, sample, probe) AS occurrence
        FROM normalized_probes
    )
    GROUP BY transcript_cluster, sample
), usual AS (
    SELECT transcript_cluster, layout AS usual_layout FROM layouts GROUP BY transcript_cluster, layout
    QUALIFY row_number() OVER (PARTITION BY transcript_cluster ORDER BY -count(*), min(sample)) = 1
)
SELECT transcript_cluster, sample,
       len(usual_layout) - len(list_intersect(layout, usual_layout)) AS n_lacking,
       len(layout) - len(list_intersect(layout, usual_layout)) AS n_extra
FROM layouts JOIN usual USING (transcript_cluster) WHERE layout <> usual_layout
