-- All records and beef records per quarter of an hour of total time.
WITH bands AS (
    SELECT
        from_minutes::INTEGER AS from_minutes,
        count(record_id) AS n_records,
        count(*) FILTER (contains(ingredients, 'beef')) AS n_beef
    FROM range(0, 241, 15) AS limits(from_minutes)
    LEFT JOIN archive
        ON total_cook_time <> 0
        AND total_cook_time >= from_minutes
        AND (total_cook_time < from_minutes + 15 OR from_minutes = 240)
    GROUP BY 1
)
SELECT *, 100 * sum(n_records) OVER (ORDER BY from_minutes) / nullif(sum(n_records) OVER (), 0) AS cumulative_pct
FROM bands
