WITH contents AS (
    SELECT fetch_id, stash_pos, fetched_at, stash ->> 'accountName' AS account_name, stash_id,
           stash ->> 'stash' AS stash_name, json_extract(stash, '$.items[*]') AS items
    FROM page_stashes
)
SELECT fetch_id, stash_pos, item_pos::INT AS item_pos, fetched_at, item ->> 'id' AS item_id,
       account_name, stash_id, stash_name, item ->> 'name' AS item_name,
       item ->> 'typeLine' AS type_line, item ->> 'note' AS note, item ->> 'league' AS league,
       TRY_CAST(regexp_extract(item ->> 'x', '^[+-]?[0-9]+$') AS INT) AS x,
       TRY_CAST(regexp_extract(item ->> 'y', '^[+-]?[0-9]+$') AS INT) AS y,
       item ->> 'icon' AS icon
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos FROM contents)
WHERE json_type(item) = 'OBJECT'
