-- The recipes of each difficulty on each day with an edit.
WITH days AS (SELECT DISTINCT changed_at::DATE AS report_day FROM versions),
candidates AS (
    SELECT url, changed_at::DATE AS since, version_no, difficulty, seconds FROM versions
    UNION ALL
    SELECT url, '-infinity'::DATE, 0, difficulty, seconds FROM latest_archive
),
states AS (
    SELECT report_day, difficulty, seconds
    FROM days
    JOIN candidates ON since <= report_day
    QUALIFY version_no = max(version_no) OVER (PARTITION BY report_day, url)
)
SELECT report_day, difficulty, count(*) AS n_recipes, sum(seconds)::DOUBLE / (60 * count(*)) AS avg_total_cooking_time
FROM states
GROUP BY report_day, difficulty
