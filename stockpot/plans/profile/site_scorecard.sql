-- Volume, gaps and mean time per source site.
SELECT
    coalesce(nullif(regexp_extract(lower(url), '^https?://(?:www\.)?([^/:?#]*)', 1), ''), 'unknown') AS site,
    count(*) AS n_records,
    count(DISTINCT url) AS n_urls,
    count(*) FILTER (total_cook_time = 0) AS n_zero_time,
    count(*) FILTER (image IS NULL) AS n_no_image,
    count(*) FILTER (contains(ingredients, 'beef')) AS n_beef,
    sum(seconds)::DOUBLE / (60 * nullif(n_records - n_zero_time, 0)) AS avg_total_cooking_time
FROM archive
GROUP BY 1
