-- Median polish of cells(target, sample, col, probe, x) within limits(max_iterations, tolerance).
WITH RECURSIVE state AS (
    SELECT target, sample, col, probe, x AS residual, 0::DOUBLE AS row_total,
           0::DOUBLE AS column_total, 0::DOUBLE AS earlier_row_total, 0 AS iterations,
           0::DOUBLE AS residual_sum, false AS converged
    FROM cells
    UNION ALL
    SELECT target, sample, col, probe, remainder - row_median, row_total + row_median,
           column_total + column_median, row_total, iterations + 1, new_sum,
           new_sum < 1e-9 OR abs(new_sum - residual_sum) <= (SELECT tolerance FROM limits) * new_sum
    FROM (
        SELECT *, coalesce(sum(abs(remainder - row_median)) OVER (PARTITION BY target), 0) AS new_sum
        FROM (
            SELECT *, median(remainder) OVER (PARTITION BY target, sample) AS row_median
            FROM (
                SELECT *, median(residual) OVER (PARTITION BY target, col) AS column_median,
                       residual - column_median AS remainder
                FROM state
                WHERE NOT converged AND iterations < (SELECT max_iterations FROM limits)
            )
        )
    )
), final AS (
    FROM state WHERE converged OR iterations = (SELECT max_iterations FROM limits)
), row_centers AS (
    SELECT target, median(earlier_row_total) AS row_center
    FROM (SELECT DISTINCT target, sample, earlier_row_total FROM final WHERE residual IS NOT NULL)
    GROUP BY target
), column_centers AS (
    SELECT target, median(column_total) AS column_center
    FROM (SELECT DISTINCT target, col, column_total FROM final) GROUP BY target
)
FROM final LEFT JOIN row_centers USING (target) LEFT JOIN column_centers USING (target)
