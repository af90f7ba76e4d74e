-- Redelivered, undated, late and overtaken events per arrival day.
WITH arrivals AS (
    SELECT
        event_id, url, changed_at, arrived_at,
        (epoch_us(arrived_at) - epoch_us(changed_at)) / 1000000 AS delay,
        count(*) AS n_deliveries
    FROM recipe_changes
    GROUP BY ALL
),
flagged AS (
    SELECT *, url <> '' AND EXISTS (
        SELECT 1
        FROM arrivals AS other
        WHERE other.url = own.url AND other.arrived_at < own.arrived_at AND other.changed_at > own.changed_at
    ) AS overtaken
    FROM arrivals AS own
)
SELECT
    arrived_at::DATE AS arrival_day,
    count(*) AS n_events,
    sum(n_deliveries - 1)::BIGINT AS n_redelivered,
    count(*) FILTER (changed_at IS NULL) AS n_undated,
    count(*) FILTER (delay > 86400) AS n_late,
    count(*) FILTER (overtaken) AS n_overtaken,
    max(delay) AS max_delay_seconds
FROM flagged
GROUP BY 1
