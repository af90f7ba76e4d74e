-- How often two unrelated keywords share a record, and their lift.
WITH hits AS (SELECT record_id, keyword, count(*) OVER (PARTITION BY keyword) AS n FROM keyword_hits)
SELECT
    a.keyword AS keyword_a,
    b.keyword AS keyword_b,
    count(*) AS n_both,
    count(*) * (SELECT count(*) FROM recipe_archive) / (a.n * b.n) AS lift
FROM hits AS a
JOIN hits AS b USING (record_id)
WHERE a.keyword < b.keyword AND NOT contains(a.keyword, b.keyword) AND NOT contains(b.keyword, a.keyword)
GROUP BY a.keyword, b.keyword, a.n, b.n
