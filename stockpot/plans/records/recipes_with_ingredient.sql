-- The beef recipes that have a usable time.
SELECT record_id, name, url, total_cook_time, difficulty
FROM archive
WHERE contains(ingredients, 'beef') AND total_cook_time <> 0
