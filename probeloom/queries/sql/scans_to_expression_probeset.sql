WITH annotation AS ({{probeset_annotation}})
SELECT target AS probeset, sample, value FROM ({{expression_of_scans}})
