-- Urls that chains of equal name and ingredients connect.
WITH RECURSIVE contents AS (
    SELECT url, name, ingredients FROM archive WHERE url IS NOT NULL
    UNION
    SELECT url, name, ingredients FROM change_events WHERE url IS NOT NULL
),
links AS (
    SELECT DISTINCT here.url, there.url AS neighbour
    FROM contents AS here
    JOIN contents AS there USING (name, ingredients)
),
reachable AS (
    SELECT url, url AS origin FROM contents
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (url) WHERE origin < neighbour
)
SELECT url, min(origin) AS group_url, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY url
