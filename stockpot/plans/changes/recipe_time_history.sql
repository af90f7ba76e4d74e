-- The periods in which a recipe's two times stay the same.
WITH openers AS (
    SELECT *
    FROM versions
    QUALIFY [cook_time, prep_time] IS DISTINCT FROM lag([cook_time, prep_time]) OVER (PARTITION BY url ORDER BY version_no)
)
SELECT
    url,
    row_number() OVER periods AS period_no,
    event_id,
    changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to,
    cook_time, prep_time, difficulty
FROM openers
WINDOW periods AS (PARTITION BY url ORDER BY version_no)
