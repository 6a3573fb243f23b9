SELECT * EXCLUDE (ts, msg_partition, msg_offset),
       CASE WHEN ts IS NULL THEN 'kept'
            WHEN clean_name IN (SELECT clean_name FROM stored_stats) THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM (SELECT * FROM stats_writes UNION ALL BY NAME SELECT * FROM stored_stats)
QUALIFY row_number() OVER (
    PARTITION BY clean_name ORDER BY ts DESC NULLS LAST, msg_partition DESC, msg_offset DESC
) = 1
