-- Records far above the upper quartile of their site.
WITH records AS (
    SELECT
        record_id,
        coalesce(nullif(regexp_extract(lower(url), '^https?://(?:www\.)?([^/:?#]*)', 1), ''), 'unknown') AS site,
        total_cook_time
    FROM archive
    WHERE total_cook_time <> 0
),
quartiles AS (
    SELECT
        site,
        list_sort(list(total_cook_time))[(count(*) + 3) // 4] AS q1,
        list_sort(list(total_cook_time))[(3 * count(*) + 3) // 4] AS q3
    FROM records
    GROUP BY site
)
SELECT record_id, site, total_cook_time, q3 + 3 * (q3 - q1) AS upper_fence
FROM records
JOIN quartiles USING (site)
WHERE total_cook_time > upper_fence
