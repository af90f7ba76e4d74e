-- How long each arrival day's files took to land.
WITH files AS (
    SELECT
        min(arrived_at)::DATE AS arrival_day,
        count(*) AS n_lines,
        (epoch_us(min(arrived_at)) - epoch_us(sent_at)) / 1e6 AS delay
    FROM feed_lines
    LEFT JOIN feed_files USING (file_id)
    GROUP BY file_id, sent_at
)
SELECT
    arrival_day,
    count(*) AS n_files,
    count(*) - count(delay) AS n_undated,
    count(*) FILTER (delay > 3600) AS n_late,
    coalesce(sum(n_lines) FILTER (delay > 3600), 0)::BIGINT AS n_late_lines,
    avg(delay) AS avg_delay_seconds,
    max(delay) AS max_delay_seconds
FROM files
GROUP BY arrival_day
