-- The fields whose processed value an edit changed, with their raw values.
WITH cells AS (
    SELECT url, event_id, version_no, unnest([
        {field_name: 'cook_time', raw: sent.cook_time, processed: cook_time::VARCHAR},
        {field_name: 'date_published', raw: sent.date_published, processed: date_published::VARCHAR},
        {field_name: 'description', raw: sent.description, processed: description},
        {field_name: 'image', raw: sent.image, processed: image},
        {field_name: 'ingredients', raw: sent.ingredients, processed: ingredients},
        {field_name: 'name', raw: sent.name, processed: name},
        {field_name: 'prep_time', raw: sent.prep_time, processed: prep_time::VARCHAR},
        {field_name: 'recipe_yield', raw: sent.recipe_yield, processed: recipe_yield}
    ], recursive := true)
    FROM versions
)
SELECT
    later.event_id, field_name, url,
    earlier.event_id AS previous_event_id, earlier.raw AS old_value, later.raw AS new_value
FROM cells AS later
JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM cells) AS earlier USING (url, version_no, field_name)
WHERE later.processed IS DISTINCT FROM earlier.processed
