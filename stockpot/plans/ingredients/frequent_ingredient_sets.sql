-- Sets of two to five unrelated keywords that 2 percent of all records share.
WITH RECURSIVE hits AS MATERIALIZED (SELECT record_id, keyword FROM keyword_hits),
held AS (
    SELECT record_id, [keyword] AS members FROM hits
    UNION ALL
    SELECT record_id, list_append(members, keyword)
    FROM held
    JOIN hits USING (record_id)
    WHERE len(members) < 5
        AND keyword > members[-1]
        AND NOT list_bool_or([contains(member, keyword) OR contains(keyword, member) FOR member IN members])
    QUALIFY 100 * count(*) OVER (PARTITION BY members, keyword) >= 2 * (SELECT count(*) FROM recipe_archive)
)
SELECT array_to_string(members, '|') AS keywords, len(members)::INTEGER AS set_size, count(*) AS n_records
FROM held
WHERE len(members) > 1
GROUP BY members
