SELECT file_name, line_no, if(text = header, 'repeated_header', reason) AS reason, line
FROM (FROM ({{tab_lines}}) WHERE reason IS NOT NULL)
LEFT JOIN (SELECT file_name, text AS header FROM ({{line_texts}}) WHERE line_no = 1)
USING (file_name)
