-- Groups of records that are equal in all processed fields.
SELECT
    min(record_id) AS first_record_id,
    url,
    count(*) AS n_copies,
    min(arrival_date) AS first_arrival,
    max(arrival_date) AS last_arrival
FROM archive
GROUP BY cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield, url
HAVING count(*) > 1
