-- Each day with records, held if it fails a check and is not among the accepted days.
WITH calendar AS (
    SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM recipe_archive
),
days AS (
    SELECT
        arrival_date,
        count(record_id) AS n_records,
        sum(total_cook_time) AS total_minutes,
        100 * count(*) FILTER (total_cook_time = 0) / nullif(n_records, 0) AS zero_pct
    FROM calendar
    LEFT JOIN archive USING (arrival_date)
    GROUP BY arrival_date
),
judged AS (
    SELECT
        *,
        median(n_records) OVER (PARTITION BY dayofweek(arrival_date)) AS usual,
        concat_ws(
            ',',
            CASE WHEN zero_pct > median(zero_pct) OVER () + 20 THEN 'lost_times' END,
            CASE WHEN n_records * 2 < usual OR n_records > usual * 2 THEN 'unusual_volume' END
        ) AS failed,
        failed <> '' AND NOT list_contains($accepted_days, arrival_date) AS is_held
    FROM days
)
SELECT
    arrival_date AS execution_date,
    IF(is_held, 'held', 'validated') AS zone,
    n_records,
    total_minutes,
    CASE WHEN is_held THEN failed END AS held_for
FROM judged
WHERE n_records > 0
