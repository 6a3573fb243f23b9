WITH applied AS (
    SELECT * FROM item_versions
    QUALIFY row_number() OVER (
        PARTITION BY item_id, date_trunc('second', ts)
        ORDER BY ts DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT item_id, ts,
       CASE WHEN lag(item_id) OVER history IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       clean_name, price, note, type_count, lag(price) OVER history AS old_price,
       lag(note) OVER history AS old_note, lag(type_count) OVER history AS old_type_count
FROM applied
WINDOW history AS (PARTITION BY item_id ORDER BY ts NULLS FIRST)
QUALIFY ts IS NOT NULL AND content IS DISTINCT FROM lag(content) OVER history
