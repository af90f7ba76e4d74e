-- Each archive record with each keyword that it has.
SELECT *
FROM archive
JOIN vocabulary ON contains(ingredients, keyword)
