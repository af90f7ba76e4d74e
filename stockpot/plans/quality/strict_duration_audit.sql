-- Durations that are not ISO 8601, count calendar units, or are misread by the lenient conversion.
WITH durations AS (
    SELECT record_id, 'cook_time' AS field_name, sent.cook_time AS raw_value, cook_time AS lenient_minutes FROM archive
    UNION ALL
    SELECT record_id, 'prep_time', sent.prep_time, prep_time FROM archive
),
readings AS (
    SELECT
        *,
        regexp_full_match(
            regexp_replace(raw_value, '[0-9]+([.,][0-9]+)?', '0', 'g'), 'P(0Y)?(0M)?(0W)?(0D)?(T(0H)?(0M)?(0S)?)?'
        ) AND right(raw_value, 1) NOT IN ('P', 'T') AS is_strict,
        [
            coalesce(TRY_CAST(replace(regexp_extract(
                split_part(raw_value, 'T', CASE WHEN i <= 4 THEN 1 ELSE 2 END), '([0-9.,]+)' || 'YMWDHMS'[i], 1
            ), ',', '.') AS DOUBLE), 0)
            FOR i IN generate_series(1, 7)
        ] AS part
    FROM durations
    WHERE raw_value <> ''
),
findings AS (
    SELECT
        *,
        part[3] * 10080 + part[4] * 1440 + part[5] * 60 + part[6] + part[7] / 60 AS true_minutes,
        CASE
            WHEN NOT is_strict THEN 'invalid'
            WHEN part[1] + part[2] > 0 THEN 'calendar'
            WHEN abs(true_minutes - lenient_minutes) > 0.000001 THEN 'misread'
        END AS finding
    FROM readings
)
SELECT
    record_id, field_name, raw_value, finding, lenient_minutes,
    CASE WHEN finding = 'misread' THEN true_minutes END AS strict_minutes
FROM findings
WHERE finding IS NOT NULL
