-- Each recipe's latest archive record.
SELECT *
FROM archive
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY arrival_date DESC, record_id DESC) = 1
