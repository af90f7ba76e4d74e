-- The share of records without a usable time.
SELECT
    count(*) AS n_records,
    count(*) FILTER (total_cook_time = 0) AS n_zero,
    100 * n_zero / nullif(n_records, 0) AS zero_pct
FROM archive
