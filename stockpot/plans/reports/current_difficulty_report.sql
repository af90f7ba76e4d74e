-- The beef report over each recipe's current version.
WITH current_recipes AS (
    SELECT ingredients, seconds, difficulty FROM versions WHERE version_no = n_versions
    UNION ALL
    SELECT ingredients, seconds, difficulty FROM latest_archive ANTI JOIN versions USING (url)
)
SELECT
    difficulty,
    count(*) AS n_recipes,
    ((200 * sum(seconds) + 60 * count(*)) // (120 * count(*))) / 100 AS avg_total_cooking_time
FROM current_recipes
WHERE contains(ingredients, 'beef') AND seconds <> 0
GROUP BY difficulty
