WITH cells AS ({{readings}}),
winners AS (
    SELECT cel_path FROM cells GROUP BY sample, cel_path
    QUALIFY row_number() OVER (
        PARTITION BY sample ORDER BY max(scanned_at) DESC NULLS LAST, cel_path
    ) = 1
)
SELECT sample, probe, cel_path, intensity FROM cells SEMI JOIN winners USING (cel_path)
