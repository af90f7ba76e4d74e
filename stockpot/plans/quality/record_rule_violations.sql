-- The quality rules that each record breaks.
SELECT record_id, 'no_name' AS rule_name, arrival_date FROM archive
WHERE name IS NULL
UNION ALL
SELECT record_id, 'no_ingredients' AS rule_name, arrival_date FROM archive
WHERE ingredients IS NULL
UNION ALL
SELECT record_id, 'no_url' AS rule_name, arrival_date FROM archive
WHERE url IS NULL
UNION ALL
SELECT record_id, 'zero_time' AS rule_name, arrival_date FROM archive
WHERE total_cook_time = 0
UNION ALL
SELECT record_id, 'no_date' AS rule_name, arrival_date FROM archive
WHERE coalesce(sent.date_published, '') = ''
UNION ALL
SELECT record_id, 'bad_date' AS rule_name, arrival_date FROM archive
WHERE sent.date_published <> '' AND date_published IS NULL
UNION ALL
SELECT record_id, 'future_date' AS rule_name, arrival_date FROM archive
WHERE date_published > arrival_date
