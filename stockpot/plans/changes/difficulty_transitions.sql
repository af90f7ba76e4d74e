-- Edits by the difficulty before and after them.
SELECT
    earlier.difficulty AS from_difficulty,
    later.difficulty AS to_difficulty,
    count(*) AS n_edits,
    count(DISTINCT later.url) AS n_recipes,
    sum(later.seconds - earlier.seconds)::DOUBLE / (60 * count(*)) AS avg_minutes_change
FROM versions AS later
JOIN versions AS earlier ON earlier.url = later.url AND earlier.version_no = later.version_no - 1
GROUP BY 1, 2
