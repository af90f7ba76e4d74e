-- The difficulty report of every keyword.
SELECT
    keyword,
    difficulty,
    count(*) AS n_records,
    ((200 * sum(seconds) + 60 * count(*)) // (120 * count(*))) / 100 AS avg_total_cooking_time
FROM keyword_hits
WHERE total_cook_time <> 0
GROUP BY keyword, difficulty
