-- The JSON keys and value types in the feed.
SELECT
    key AS json_key,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS n_lines,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen,
    json_type IN ('string', 'null') AND json_key IN (
        'cookTime', 'datePublished', 'description', 'image', 'ingredients', 'name', 'prepTime', 'recipeYield', 'url'
    ) AS expected
FROM line_members
WHERE key IS NOT NULL
GROUP BY 1, 2
