WITH objects AS (
    SELECT DISTINCT msg_partition, msg_offset, make_timestamp(epoch_us(ts)) AS ts,
           CASE WHEN TRY(json_type(msg_value)) = 'OBJECT' THEN msg_value END AS doc
    FROM enriched_records
)
SELECT doc ->> 'id' AS item_id, doc ->> 'cleanName' AS clean_name,
       TRY_CAST(regexp_extract(doc ->> 'count', '^[+-]?[0-9]+$') AS BIGINT) AS type_count,
       doc ->> 'accountName' AS account_name,
       TRY_CAST(regexp_extract(doc ->> 'x', '^[+-]?[0-9]+$') AS INT) AS x,
       TRY_CAST(regexp_extract(doc ->> 'y', '^[+-]?[0-9]+$') AS INT) AS y,
       doc ->> 'note' AS note, doc ->> 'icon' AS icon, doc ->> 'league' AS league,
       TRY_CAST(doc ->> 'price' AS DOUBLE) AS price,
       doc ->> 'stashName' AS stash_name, doc ->> 'privateMessage' AS private_message,
       ts, msg_partition, msg_offset
FROM objects
WHERE item_id IS NOT NULL AND clean_name IS NOT NULL AND isfinite(price)
