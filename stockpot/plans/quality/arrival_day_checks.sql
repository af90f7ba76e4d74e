-- Every calendar day of the archive, against the usual volume of its weekday and the usual share of missing times.
WITH calendar AS (
    SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM recipe_archive
),
days AS (
    SELECT
        arrival_date,
        count(record_id) AS n_records,
        100 * count(*) FILTER (total_cook_time = 0) / nullif(n_records, 0) AS zero_pct
    FROM calendar
    LEFT JOIN archive USING (arrival_date)
    GROUP BY arrival_date
)
SELECT
    arrival_date,
    n_records,
    median(n_records) OVER (PARTITION BY dayofweek(arrival_date)) AS usual_records,
    zero_pct,
    median(zero_pct) OVER () AS usual_zero_pct,
    CASE
        WHEN n_records = 0 THEN 'no_arrivals'
        WHEN n_records * 2 < usual_records THEN 'low_volume'
        WHEN n_records > usual_records * 2 THEN 'high_volume'
        WHEN zero_pct > usual_zero_pct + 20 THEN 'times_lost'
    END AS finding
FROM days
