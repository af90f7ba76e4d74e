-- Each text without the non-blank lines that four or more sources have.
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 4 AS is_boilerplate
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM lines)
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
        count(*) FILTER (is_boilerplate) AS n_lines_removed
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents
LEFT JOIN cleaned USING (doc_id)
