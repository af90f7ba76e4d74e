-- The mean preparation and cooking minutes of all records.
SELECT
    count(*) AS n_records,
    sum(round(prep_time * 60)) / (60 * count(*)) AS avg_prep_time,
    sum(round(cook_time * 60)) / (60 * count(*)) AS avg_cook_time
FROM archive
