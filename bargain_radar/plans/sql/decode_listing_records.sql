SELECT msg_partition, msg_offset, ts,
       doc ->> 'id' AS item_id, doc ->> 'accountName' AS account_name,
       doc ->> 'stashID' AS stash_id, doc ->> 'stashName' AS stash_name,
       doc ->> 'name' AS item_name, doc ->> 'typeLine' AS type_line,
       doc ->> 'note' AS note, doc ->> 'league' AS league,
       TRY_CAST(regexp_extract(doc ->> 'x', '^[+-]?[0-9]+$') AS INT) AS x,
       TRY_CAST(regexp_extract(doc ->> 'y', '^[+-]?[0-9]+$') AS INT) AS y,
       doc ->> 'icon' AS icon,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN item_id IS NULL THEN 'missing_item_id'
            WHEN account_name IS NULL THEN 'missing_account_name'
            WHEN league IS NULL THEN 'missing_league'
            WHEN item_name IS NULL THEN 'missing_item_name'
            WHEN type_line IS NULL THEN 'missing_type_line' END AS reject_reason
FROM listing_objects
