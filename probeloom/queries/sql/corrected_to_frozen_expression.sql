WITH normalized_probes AS (SELECT * EXCLUDE (known) FROM ({{frozen_rows}}))
FROM ({{frozen_summarize}})
