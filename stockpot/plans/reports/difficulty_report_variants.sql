-- The beef report as published, and under each stricter rule.
WITH beef AS (
    SELECT
        total_cook_time,
        regexp_matches(ingredients, '(^|\PL)beef(\PL|$)') AS is_word,
        [
            regexp_extract(
                replace(t, ',', '.'),
                replace(
                    '^P(?:#Y)?(?:#M)?(?:#W)?(?:#D)?(?:T(?:#H)?(?:#M)?(?:#S)?)?$', '#', '([0-9]+(?:\.[0-9]+)?)'
                ),
                ['years', 'months', 'weeks', 'days', 'hours', 'minutes', 'seconds']
            )
            FOR t IN [sent.cook_time, sent.prep_time] IF t NOT LIKE '%T'
        ] AS parts
    FROM archive
    WHERE contains(ingredients, 'beef')
),
variants AS (
    SELECT 'published' AS variant, total_cook_time AS total FROM beef
    UNION ALL
    SELECT 'whole_word', total_cook_time FROM beef WHERE is_word
    UNION ALL
    SELECT 'plausible_times', total_cook_time FROM beef WHERE total_cook_time <= 1440
    UNION ALL
    SELECT
        'strict_durations',
        list_sum([
            ('0' || p.weeks)::DOUBLE * 10080 + ('0' || p.days)::DOUBLE * 1440 + ('0' || p.hours)::DOUBLE * 60
            + ('0' || p.minutes)::DOUBLE + ('0' || p.seconds)::DOUBLE / 60
            FOR p IN parts IF ('0' || p.years)::DOUBLE + ('0' || p.months)::DOUBLE = 0
        ])
    FROM beef
),
reports AS (
    SELECT
        variant,
        CASE WHEN total < 30 THEN 'easy' WHEN total <= 60 THEN 'medium' ELSE 'hard' END AS difficulty,
        count(*) AS n_records,
        avg(total) AS avg_total_cooking_time
    FROM variants
    WHERE total <> 0
    GROUP BY ALL
)
SELECT reports.*, reports.avg_total_cooking_time - published.avg_total_cooking_time AS change
FROM reports
LEFT JOIN reports AS published ON published.variant = 'published' AND published.difficulty = reports.difficulty
