-- The status and raw fields of every feed line.
SELECT line_id, status, cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield, url
FROM parsed_lines
