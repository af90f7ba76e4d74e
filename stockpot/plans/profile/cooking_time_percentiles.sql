-- Percentiles of total time per difficulty, by position and without interpolation.
WITH levels AS (
    SELECT difficulty, count(*) AS n_records, list(total_cook_time ORDER BY total_cook_time) AS totals
    FROM archive
    WHERE total_cook_time <> 0
    GROUP BY difficulty
)
SELECT
    difficulty,
    n_records,
    totals[1] AS min_minutes,
    totals[(50 * n_records + 99) // 100] AS p50,
    totals[(90 * n_records + 99) // 100] AS p90,
    totals[(99 * n_records + 99) // 100] AS p99,
    totals[n_records] AS max_minutes
FROM levels
