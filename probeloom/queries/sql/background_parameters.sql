WITH annotated AS (FROM ({{readings}}) JOIN ({{transcript_annotation}}) USING (probe))
FROM ({{background_model}})
