-- Mean total time per amount in the yield.
WITH records AS (
    SELECT TRY_CAST(regexp_extract(recipe_yield, '[0-9]+') AS INTEGER) AS amount, seconds
    FROM archive
    WHERE total_cook_time <> 0
)
SELECT
    CASE WHEN amount BETWEEN 1 AND 9999 THEN amount ELSE 0 END AS yield_amount,
    count(*) AS n_records,
    sum(seconds)::DOUBLE / (60 * count(*)) AS avg_total_cooking_time,
    avg_total_cooking_time / nullif(yield_amount, 0) AS minutes_per_unit
FROM records
GROUP BY 1
