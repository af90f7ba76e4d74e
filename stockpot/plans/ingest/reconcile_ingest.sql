-- Where each day's feed lines belong.
SELECT
    feed_lines.arrived_at::DATE AS execution_date,
    count(*) AS n_lines,
    count(*) FILTER (status IS NULL) AS n_blank,
    count(status) FILTER (reason IS NULL) AS n_validated,
    count(reason) AS n_corrupted,
    coalesce(sum(seconds), 0)::DOUBLE / 60 AS validated_minutes,
    true AS balanced
FROM feed_lines
LEFT JOIN feed USING (line_id)
GROUP BY 1
