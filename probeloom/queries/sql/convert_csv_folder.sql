WITH split_lines AS (
    SELECT *, [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM ({{line_texts}})
    WHERE ends_with(file_name, '.csv')
      AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*')
)
SELECT file_name, sample, probe, target, intensity_value
FROM ({{judged_fields}}) WHERE reason IS NULL
