-- The processed records that arrived on one day.
SELECT
    record_id, cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield, url,
    total_cook_time, arrival_date AS execution_date
FROM archive
WHERE arrival_date = $day
