SELECT 'probeset' AS level, * FROM ({{probeset_annotation}})
UNION ALL
SELECT 'transcript_cluster', * FROM ({{transcript_annotation}})
