WITH spreads AS (
    SELECT sample, count(*) AS n_values,
           if(median(abs(residual)) < 1e-9, 0, median(abs(residual))) AS residual_spread
    FROM ({{polished_transcripts}}) WHERE residual IS NOT NULL GROUP BY sample
)
SELECT *, residual_spread / nullif(median(residual_spread) OVER (), 0) AS relative_spread FROM spreads
