SELECT msg_partition, msg_offset, ts, item_id,
       CASE WHEN lag(item_id) OVER history IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       price, type_count, lag(price) OVER history AS old_price,
       lag(type_count) OVER history AS old_type_count
FROM item_versions
WINDOW history AS (PARTITION BY item_id ORDER BY ts NULLS FIRST, msg_partition, msg_offset)
QUALIFY ts IS NOT NULL AND content IS DISTINCT FROM lag(content) OVER history
