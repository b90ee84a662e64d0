SELECT DISTINCT target AS probeset, sample, row_total + column_center AS value
FROM ({{polished_probesets}})
