WITH corrected AS (
    FROM ({{convert_tsv_folder}})
    WHERE sample IS NOT NULL AND target IS NOT NULL AND file_name IN (
        SELECT file_name FROM ({{line_texts}})
        WHERE line_no = 1 AND lower(string_split(text, chr(9))[3]) = 'transcript_cluster'
    )
)
SELECT sample, probe, target AS transcript_cluster, normalized_intensity_value
FROM ({{normalized_rows}})
