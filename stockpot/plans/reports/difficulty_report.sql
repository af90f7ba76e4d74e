-- The mean minutes of beef recipes per difficulty, to two decimals with halves going up.
SELECT difficulty, ((200 * sum(seconds) + 60 * count(*)) // (120 * count(*))) / 100 AS avg_total_cooking_time
FROM archive
WHERE contains(ingredients, 'beef') AND total_cook_time <> 0
GROUP BY difficulty
