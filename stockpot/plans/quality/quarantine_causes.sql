-- Each arrival day's corrupted lines by cause.
SELECT
    arrived_at::DATE AS arrival_day,
    CASE
        WHEN reason = 'empty' THEN 'no_content'
        WHEN regexp_full_match(raw_line, '(?s)\s*\{.*\}\s*') THEN 'bad_syntax'
        WHEN regexp_full_match(raw_line, '(?s)\s*\{.*') THEN 'end_lost'
        WHEN regexp_full_match(raw_line, '(?s).*\}\s*') THEN 'start_lost'
        ELSE 'not_an_object'
    END AS cause,
    count(*) AS n_lines,
    min(line_id) AS example_line_id
FROM feed
WHERE reason IS NOT NULL
GROUP BY arrival_day, cause
