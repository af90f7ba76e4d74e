-- The difficulty report of every entry of the ingredient list together with all entries below it.
WITH RECURSIVE members AS (
    SELECT keyword_id AS head_id, keyword_id, keyword FROM ingredient_keywords
    UNION
    SELECT head_id, child.keyword_id, child.keyword
    FROM members
    JOIN ingredient_keywords AS child ON child.parent_id = members.keyword_id
),
belonging AS (
    SELECT DISTINCT head_id, record_id, difficulty, seconds
    FROM members
    JOIN keyword_hits ON keyword_hits.keyword = lower(members.keyword)
    WHERE total_cook_time <> 0
)
SELECT
    head_id AS keyword_id,
    difficulty,
    count(*) AS n_records,
    ((200 * sum(seconds) + 60 * count(*)) // (120 * count(*))) / 100 AS avg_total_cooking_time
FROM belonging
GROUP BY head_id, difficulty
