-- Every feed line with its status and its nine raw fields.
WITH objects AS (
    SELECT
        line_id,
        max(text) FILTER (key = 'cookTime') AS cook_time,
        max(text) FILTER (key = 'datePublished') AS date_published,
        max(text) FILTER (key = 'description') AS description,
        max(text) FILTER (key = 'image') AS image,
        max(text) FILTER (key = 'ingredients') AS ingredients,
        max(text) FILTER (key = 'name') AS name,
        max(text) FILTER (key = 'prepTime') AS prep_time,
        max(text) FILTER (key = 'recipeYield') AS recipe_yield,
        max(text) FILTER (key = 'url') AS url
    FROM line_members
    GROUP BY line_id
)
SELECT
    *,
    CASE
        WHEN objects.line_id IS NOT NULL THEN 'parsed'
        WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        ELSE 'malformed'
    END AS status
FROM (SELECT * REPLACE (ltrim(raw_line, chr(65279)) AS raw_line) FROM feed_lines)
LEFT JOIN objects USING (line_id)
