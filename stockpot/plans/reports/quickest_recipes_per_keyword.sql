-- The ten quickest recipes of each keyword.
SELECT
    keyword,
    (row_number() OVER (PARTITION BY keyword ORDER BY total_cook_time, record_id))::INTEGER AS place,
    record_id, url, name, total_cook_time
FROM latest_archive
JOIN vocabulary ON contains(ingredients, keyword)
WHERE total_cook_time <> 0
QUALIFY place <= 10
