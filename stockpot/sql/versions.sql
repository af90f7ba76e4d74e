-- The change events that are versions of a recipe, numbered in the order in which they were made.
SELECT
    *,
    row_number() OVER (PARTITION BY url ORDER BY changed_at, event_id) AS version_no,
    count(*) OVER (PARTITION BY url) AS n_versions
FROM change_events
WHERE url IS NOT NULL AND changed_at IS NOT NULL
