-- Recipes that differ between what was known on two days.
WITH snapshots AS (
    SELECT *, row(cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield) AS content
    FROM versions
    JOIN (VALUES ('old', $old_day), ('new', $new_day)) AS days(side, day) ON arrived_at < day
    QUALIFY version_no = max(version_no) OVER (PARTITION BY side, url)
)
SELECT
    later.url,
    CASE WHEN earlier.url IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    earlier.event_id AS old_event_id,
    later.event_id AS new_event_id,
    earlier.total_cook_time AS old_total_cook_time,
    later.total_cook_time AS new_total_cook_time
FROM snapshots AS later
LEFT JOIN snapshots AS earlier ON earlier.url = later.url AND earlier.side = 'old'
WHERE later.side = 'new' AND earlier.content IS DISTINCT FROM later.content
