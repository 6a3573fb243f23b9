SELECT fetch_id, fetched_at, stash_pos::INT AS stash_pos, stash ->> 'id' AS stash_id, stash
FROM (
    SELECT *, unnest(stashes) AS stash, generate_subscripts(stashes, 1) - 1 AS stash_pos
    FROM (SELECT * EXCLUDE (doc), json_extract(doc, '$.stashes[*]') AS stashes FROM checked_pages)
)
WHERE json_type(stash) = 'OBJECT'
