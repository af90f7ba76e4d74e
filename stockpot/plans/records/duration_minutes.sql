-- The minutes and difficulty of every archive record.
SELECT record_id, cook_time, prep_time, total_cook_time, difficulty
FROM archive
