-- Records per publication year, against the year before and the peak.
WITH years AS (
    SELECT year(date_published)::INTEGER AS publication_year, count(*) AS n_records
    FROM archive
    WHERE date_published IS NOT NULL
    GROUP BY 1
)
SELECT
    years.*,
    years.n_records - coalesce(earlier.n_records, 0) AS change_from_prior_year,
    years.n_records = (SELECT max(n_records) FROM years) AS is_peak
FROM years
LEFT JOIN years AS earlier ON earlier.publication_year = years.publication_year - 1
