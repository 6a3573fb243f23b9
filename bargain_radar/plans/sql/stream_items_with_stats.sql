SELECT i.msg_partition, i.msg_offset, i.ts, item_id, i.clean_name, price,
       s.ts AS stats_ts, avg_price, std_price
FROM item_writes i LEFT JOIN stats_writes s
  ON s.clean_name = i.clean_name AND s.ts <= i.ts AND s.ts > i.ts - INTERVAL 6 HOUR
QUALIFY row_number() OVER (
    PARTITION BY i.msg_partition, i.msg_offset
    ORDER BY s.ts DESC, s.msg_partition DESC, s.msg_offset DESC
) = 1
