-- The cleaned text of every archive record.
SELECT record_id, description, ingredients, name, recipe_yield
FROM archive
