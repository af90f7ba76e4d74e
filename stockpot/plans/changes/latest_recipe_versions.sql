-- Each recipe's last version.
SELECT url, event_id, changed_at, name, total_cook_time, difficulty, n_versions
FROM versions
WHERE version_no = n_versions
