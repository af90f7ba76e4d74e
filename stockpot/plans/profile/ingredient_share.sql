-- The share of records with beef.
SELECT
    count(*) AS n_records,
    count(*) FILTER (contains(ingredients, 'beef')) AS n_matching,
    100 * n_matching / nullif(n_records, 0) AS matching_pct
FROM archive
