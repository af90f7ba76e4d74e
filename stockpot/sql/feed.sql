-- The processed non-blank feed lines, with the reason why a line is corrupted.
SELECT
    *,
    CASE
        WHEN status = 'malformed' THEN 'malformed'
        WHEN concat(
            sent.cook_time, sent.prep_time, date_published, description, image, ingredients, name, recipe_yield, url
        ) = '' THEN 'empty'
    END AS reason
FROM processed_lines
WHERE status <> 'blank'
