SELECT file_name, CASE WHEN ends_with(file_name, '.tsv') THEN 'skipped' ELSE 'converted' END AS action,
       count(probe) AS n_rows
FROM (SELECT DISTINCT file_name FROM flat_lines WHERE NOT ends_with(file_name, '.csv'))
LEFT JOIN ({{convert_tsv_folder}}) USING (file_name) GROUP BY ALL
