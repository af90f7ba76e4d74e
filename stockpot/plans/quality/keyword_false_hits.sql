-- Records that have each keyword anywhere, and as a whole word.
WITH RECURSIVE occurrences AS (
    SELECT keyword, record_id, ingredients, instr(ingredients, keyword) AS start FROM keyword_hits
    UNION ALL
    SELECT keyword, record_id, ingredients, start + instr(ingredients[start + 1:], keyword)
    FROM occurrences
    WHERE contains(ingredients[start + 1:], keyword)
)
SELECT
    keyword,
    count(DISTINCT record_id) AS n_substring,
    count(DISTINCT record_id) FILTER (
        NOT regexp_matches((' ' || ingredients)[start] || ingredients[start + length(keyword)], '\pL')
    ) AS n_whole_word,
    n_substring - n_whole_word AS n_false_hits
FROM vocabulary
LEFT JOIN occurrences USING (keyword)
GROUP BY keyword
