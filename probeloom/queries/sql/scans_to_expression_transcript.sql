WITH annotation AS ({{transcript_annotation}})
SELECT target AS transcript_cluster, sample, value FROM ({{expression_of_scans}})
