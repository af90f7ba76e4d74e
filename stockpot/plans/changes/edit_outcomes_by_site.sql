-- Per site, the edits that changed nothing or restored the version before the last.
WITH contents AS (
    SELECT
        url,
        version_no,
        to_json((cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield)) AS content
    FROM versions
),
edits AS (
    SELECT url, content, lag(content) OVER history AS one_before, lag(content, 2) OVER history AS two_before
    FROM contents
    WINDOW history AS (PARTITION BY url ORDER BY version_no)
    QUALIFY version_no > 1
)
SELECT
    coalesce(nullif(regexp_extract(lower(url), '^https?://(?:www\.)?([^/:?#]*)', 1), ''), 'unknown') AS site,
    count(*) AS n_edits,
    count(*) FILTER (content = one_before) AS n_unchanged,
    count(*) FILTER (content <> one_before AND content = two_before) AS n_undoing,
    100 * (n_unchanged + n_undoing) / n_edits AS wasted_pct
FROM edits
GROUP BY 1
