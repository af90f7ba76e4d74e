-- The keywords that are searched for.
SELECT DISTINCT lower(keyword) AS keyword
FROM ingredient_keywords
WHERE keyword <> ''
