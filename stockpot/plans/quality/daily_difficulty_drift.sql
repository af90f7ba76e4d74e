-- The distance between each day's mix of difficulties and that of the seven days before.
WITH days AS (
    SELECT
        arrival_date,
        count(*) AS n,
        count(*) FILTER (difficulty = 'unknown') AS n_unknown,
        count(*) FILTER (difficulty = 'easy') AS n_easy,
        count(*) FILTER (difficulty = 'medium') AS n_medium,
        count(*) FILTER (difficulty = 'hard') AS n_hard
    FROM archive
    GROUP BY arrival_date
)
SELECT
    today.arrival_date,
    today.n AS n_records,
    coalesce(sum(earlier.n), 0)::BIGINT AS n_baseline,
    (
        abs(max(today.n_unknown) / today.n - sum(earlier.n_unknown) / sum(earlier.n))
        + abs(max(today.n_easy) / today.n - sum(earlier.n_easy) / sum(earlier.n))
        + abs(max(today.n_medium) / today.n - sum(earlier.n_medium) / sum(earlier.n))
        + abs(max(today.n_hard) / today.n - sum(earlier.n_hard) / sum(earlier.n))
    ) / 2 AS drift
FROM days AS today
LEFT JOIN days AS earlier ON today.arrival_date - earlier.arrival_date BETWEEN 1 AND 7
GROUP BY today.arrival_date, today.n
