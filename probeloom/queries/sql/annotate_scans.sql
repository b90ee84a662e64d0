SELECT sample, probe, level, target, intensity
FROM ({{readings}}) JOIN ({{build_annotation_tables}}) USING (probe)
