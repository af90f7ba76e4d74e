-- Counts and mean times by year, difficulty and beef, with all subtotals.
WITH records AS (
    SELECT
        coalesce(year(date_published)::VARCHAR, 'unknown') AS published,
        difficulty AS level,
        CASE WHEN contains(ingredients, 'beef') THEN 'yes' ELSE 'no' END AS beef,
        prep_time, cook_time, seconds
    FROM archive
    WHERE total_cook_time <> 0
)
SELECT
    coalesce(published, 'all') AS publication_year,
    coalesce(level, 'all') AS difficulty,
    coalesce(beef, 'all') AS has_beef,
    count(*) AS n_records,
    sum(round(prep_time * 60)) / (60 * count(*)) AS avg_prep_time,
    sum(round(cook_time * 60)) / (60 * count(*)) AS avg_cook_time,
    sum(seconds)::DOUBLE / (60 * count(*)) AS avg_total_cooking_time
FROM records
GROUP BY CUBE (published, level, beef)
HAVING count(*) > 0
