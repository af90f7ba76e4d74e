-- A table's rows with processed recipe fields, total minutes and seconds, difficulty and the fields as sent.
WITH converted AS (
    SELECT
        * EXCLUDE (cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield, url),
        struct_pack(
            cook_time, date_published, description, image, ingredients, name, prep_time, recipe_yield, url
        ) AS sent,
        [
            coalesce(TRY_CAST(regexp_extract(t, '([0-9]+)H', 1) AS INTEGER), 0)::DOUBLE * 60
            + coalesce(TRY_CAST(regexp_extract(t, '([0-9]+)M', 1) AS INTEGER), 0)
            + coalesce(TRY_CAST(regexp_extract(t, '([0-9]+)S', 1) AS INTEGER), 0)::DOUBLE / 60
            FOR t IN [cook_time, prep_time]
        ] AS minutes,
        regexp_extract(date_published, '^ *([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})(?:[^0-9]|$)', ['y', 'm', 'd']) AS ymd,
        [
            lower(regexp_replace(trim(t, ' '), ' {2,}', '', 'g')) FOR t IN [description, ingredients, name, recipe_yield]
        ] AS tidied
    FROM $source
),
tokenized AS (
    SELECT
        * EXCLUDE (tidied),
        [regexp_extract_all(t, '&#[0-9]+;?|&#x[0-9a-f]+;?|&[a-z0-9]*;?|[^&]+') FOR t IN tidied] AS tokens
    FROM converted
),
entities AS (
    SELECT
        token,
        CASE WHEN token LIKE '&#%' THEN
            coalesce(TRY_CAST(replace(rtrim(token[3:], ';'), 'x', '0x') AS BIGINT), 1114112)
        END AS code,
        regexp_extract(token, '^&($bare_entity_names)', 1) AS bare
    FROM (SELECT DISTINCT unnest(flatten(tokens)) AS token FROM tokenized)
    WHERE token LIKE '&%'
),
decoder AS (
    SELECT map(list(token), list(CASE
        WHEN code < 160 THEN ($first_160_characters)[code + 1]
        WHEN code > 1114111 OR code BETWEEN 55296 AND 57343 THEN chr(65533)
        WHEN code BETWEEN 64976 AND 65007 OR code % 65536 >= 65534 THEN ''
        WHEN code IS NOT NULL THEN chr(code::INTEGER)
        ELSE coalesce(named[token[2:]], named[bare] || token[length(bare) + 2:])
    END)) AS decoded
    FROM entities, (SELECT map($entity_names, $entity_texts) AS named)
),
cleaned AS (
    SELECT
        * EXCLUDE (tokens, decoded),
        [nullif(array_to_string([coalesce(decoded[p], p) FOR p IN t], ''), '') FOR t IN tokens] AS texts
    FROM tokenized, decoder
)
SELECT
    * EXCLUDE (minutes, ymd, texts),
    minutes[1] AS cook_time,
    TRY_CAST(nullif(lpad(ymd.y, 4, '0'), '0000') || '-' || ymd.m || '-' || ymd.d AS DATE) AS date_published,
    texts[1] AS description,
    nullif(sent.image, '') AS image,
    texts[2] AS ingredients,
    texts[3] AS name,
    minutes[2] AS prep_time,
    texts[4] AS recipe_yield,
    nullif(sent.url, '') AS url,
    cook_time + prep_time AS total_cook_time,
    round(total_cook_time * 60)::BIGINT AS seconds,
    CASE
        WHEN total_cook_time = 0 THEN 'unknown'
        WHEN total_cook_time < 30 THEN 'easy'
        WHEN total_cook_time <= 60 THEN 'medium'
        ELSE 'hard'
    END AS difficulty
FROM cleaned
