-- The publication date of every archive record.
SELECT record_id, date_published
FROM archive
