-- Typed fields and the reason to reject each of split_lines(file_name, line_no, line, text, f).
SELECT file_name, line_no, line, text,
       CASE WHEN f[1] NOT IN ('', 'NA', 'NaN') THEN f[1] END AS sample,
       try_cast(f[2] AS BIGINT) AS probe,
       CASE WHEN f[3] NOT IN ('', 'NA', 'NaN') THEN f[3] END AS target,
       CASE WHEN f[4] NOT IN ('', 'NA', 'NaN') THEN try_cast(f[4] AS DOUBLE) END AS intensity_value,
       CASE
           WHEN len(f) <> 4 THEN 'field_count'
           WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_probe'
           WHEN NOT regexp_full_match(f[4], '|NA|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN 'bad_value'
       END AS reason
FROM split_lines WHERE line_no <> 1 AND text <> ''
