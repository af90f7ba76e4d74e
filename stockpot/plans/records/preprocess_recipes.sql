-- The processed form of every archive record.
SELECT
    record_id, cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield, url,
    total_cook_time, coalesce($run_date, current_date) AS execution_date
FROM archive
