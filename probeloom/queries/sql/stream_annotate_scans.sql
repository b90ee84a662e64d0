SELECT cel_path, probe, target AS probeset, sample, intensity
FROM ({{readings}}) JOIN ({{probeset_annotation}}) USING (probe)
