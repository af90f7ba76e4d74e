-- Each file's landed lines against its declared lines.
SELECT
    file_id,
    file_path,
    declared_lines,
    count(line_id) AS landed_lines,
    CASE
        WHEN file_path IS NULL THEN 'unlisted'
        WHEN declared_lines IS NULL THEN 'undeclared'
        WHEN landed_lines = declared_lines THEN 'complete'
        WHEN landed_lines = 0 THEN 'missing'
        WHEN landed_lines < declared_lines THEN 'short'
        ELSE 'surplus'
    END AS status
FROM feed_files
FULL JOIN feed_lines USING (file_id)
GROUP BY 1, 2, 3
