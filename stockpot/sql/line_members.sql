-- The top-level members of the feed lines that are standard JSON objects. An empty object has a null key.
WITH objects AS MATERIALIZED (
    SELECT *
    FROM (SELECT * REPLACE (ltrim(raw_line, chr(65279)) AS raw_line) FROM feed_lines)
    WHERE regexp_matches(raw_line, '^\s*\{')
        AND json_valid(raw_line)
        AND NOT regexp_matches(regexp_replace(raw_line, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
)
SELECT line_id, arrived_at, member.key, member.type, member.value ->> '$' AS text
FROM objects
LEFT JOIN LATERAL json_each(raw_line) AS member ON true
QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
