SELECT * EXCLUDE (ts, msg_partition, msg_offset),
       CASE WHEN ts IS NULL THEN 'kept'
            WHEN item_id IN (SELECT item_id FROM stored_items) THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM (SELECT * FROM item_writes UNION ALL BY NAME SELECT * FROM stored_items)
QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY ts DESC NULLS LAST, msg_partition DESC, msg_offset DESC
) = 1
