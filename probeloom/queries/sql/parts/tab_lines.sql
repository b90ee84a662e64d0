WITH split_lines AS (
    SELECT *, string_split(text, chr(9)) AS f FROM ({{line_texts}})
    WHERE NOT ends_with(file_name, '.csv')
)
FROM ({{judged_fields}})
