-- Null, blank, filled and distinct raw values per day and field.
SELECT
    arrival_date,
    field_name,
    count(*) FILTER (raw IS NULL) AS n_null,
    count(*) FILTER (trim(raw, ' ') = '') AS n_blank,
    count(*) FILTER (trim(raw, ' ') <> '') AS n_filled,
    count(DISTINCT raw) FILTER (trim(raw, ' ') <> '') AS n_distinct,
    (max(length(raw)) FILTER (trim(raw, ' ') <> ''))::INTEGER AS max_length
FROM recipe_archive UNPIVOT INCLUDE NULLS (
    raw FOR field_name IN (
        cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield, url
    )
)
GROUP BY arrival_date, field_name
