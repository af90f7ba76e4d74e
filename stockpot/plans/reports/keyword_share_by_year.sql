-- Each keyword's share of, and rank among, each year's records.
SELECT
    year(date_published)::INTEGER AS publication_year,
    keyword,
    count(*) FILTER (contains(ingredients, keyword)) AS n_matching,
    100 * n_matching / count(*) AS matching_pct,
    (rank() OVER (PARTITION BY publication_year ORDER BY n_matching DESC))::INTEGER AS year_rank
FROM archive
JOIN vocabulary ON date_published IS NOT NULL
GROUP BY 1, 2
