WITH files AS (
    SELECT file_name, count(*) AS n_lines, coalesce(max(text) FILTER (line_no = 1), '') AS header
    FROM ({{line_texts}}) GROUP BY file_name
), named AS (
    SELECT *, [
        upper(regexp_replace(name, '^"(.*)"$', '\1', 's'))
        FOR name IN string_split(header, if(ends_with(file_name, '.csv'), ',', chr(9)))
    ] AS headers
    FROM files
)
SELECT file_name,
       [name FOR name IN ['TRANSCRIPT_CLUSTER', 'PROBESET'] IF name IN headers][1] AS level,
       coalesce(array_to_string(
           [name FOR name IN ['SAMPLE', 'PROBE', 'INTENSITY_VALUE'] IF name NOT IN headers], ','
       ), '') AS missing_headers,
       level IS NOT NULL AND list_has_all(headers, ['SAMPLE', 'PROBE', 'INTENSITY_VALUE']) AS accepted,
       n_lines
FROM named
