-- All finite rows, normalized to the distribution of the known arrays.
WITH ranked AS (
    SELECT sample, probe, transcript_cluster, intensity_value AS x,
           coalesce(is_reference, false) AS known, count(*) OVER (PARTITION BY sample) AS n,
           row_number() OVER (
               PARTITION BY sample ORDER BY intensity_value, probe, transcript_cluster
           ) - 1 AS i
    FROM corrected_transcripts LEFT JOIN sample_sheet USING (sample) WHERE isfinite(intensity_value)
), extent AS (
    SELECT greatest(max(n), 2) - 1 AS last FROM ranked WHERE known
), wanted AS (
    SELECT sample, j, j * (n - 1) / (FROM extent) AS place
    FROM (
        SELECT *, unnest(generate_series(0, (FROM extent))) AS j
        FROM (SELECT DISTINCT sample, n FROM ranked WHERE known)
    )
), target AS (
    SELECT j, avg(below.x + (place - below.i) * (above.x - below.x)) AS x
    FROM wanted
    JOIN ranked below ON below.sample = wanted.sample AND below.i = floor(place)
    JOIN ranked above ON above.sample = wanted.sample AND above.i = ceil(place)
    GROUP BY j
)
SELECT sample, probe, transcript_cluster, known,
       below.x + (place - below.j) * (above.x - below.x) AS normalized_intensity_value
FROM (SELECT *, if(n = 1, 0.5, i / (n - 1)) * (FROM extent) AS place FROM ranked)
LEFT JOIN target below ON below.j = floor(place)
LEFT JOIN target above ON above.j = ceil(place)
