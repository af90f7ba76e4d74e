-- Files that have exactly the lines of an earlier file.
WITH files AS (
    SELECT file_id, min(arrived_at) AS arrived_at, list(raw_line ORDER BY line_no, line_id) AS content
    FROM feed_lines
    GROUP BY file_id
)
SELECT
    file_id,
    first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id,
    len(content) AS n_lines
FROM files
QUALIFY file_id <> original_file_id
