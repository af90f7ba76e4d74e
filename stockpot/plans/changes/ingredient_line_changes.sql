-- The ingredient lines that only one of two consecutive versions has.
WITH lines AS (
    SELECT DISTINCT event_id, trim(piece, ' ' || chr(9)) AS ingredient_line
    FROM versions, unnest(regexp_split_to_array(ingredients, '[\r\n]')) AS pieces(piece)
    WHERE ingredient_line <> ''
),
edits AS (
    SELECT url, event_id, lag(event_id) OVER (PARTITION BY url ORDER BY version_no) AS previous_event_id
    FROM versions
    QUALIFY version_no > 1
),
sides AS (
    SELECT url, event_id, ingredient_line, 'added' AS side FROM edits JOIN lines USING (event_id)
    UNION ALL
    SELECT url, edits.event_id, ingredient_line, 'removed' FROM edits JOIN lines ON lines.event_id = previous_event_id
)
SELECT event_id, ingredient_line, url, min(side) AS change_kind
FROM sides
GROUP BY event_id, ingredient_line, url
HAVING count(*) = 1
