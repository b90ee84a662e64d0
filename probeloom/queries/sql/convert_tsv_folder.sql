SELECT file_name, sample, probe, target, intensity_value FROM ({{tab_lines}}) WHERE reason IS NULL
