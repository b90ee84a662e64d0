SELECT *, CASE WHEN ends_with(line, chr(13)) THEN line[:-2] ELSE line END AS text FROM flat_lines
