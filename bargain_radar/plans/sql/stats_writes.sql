WITH objects AS (
    SELECT DISTINCT msg_partition, msg_offset, make_timestamp(epoch_us(ts)) AS ts,
           CASE WHEN TRY(json_type(msg_value)) = 'OBJECT' THEN msg_value END AS doc
    FROM stats_records
)
SELECT doc ->> 'cleanName' AS clean_name,
       TRY_CAST(doc ->> 'avgPrice' AS DOUBLE) AS avg_price,
       TRY_CAST(doc ->> 'STD' AS DOUBLE) AS std_price,
       TRY_CAST(doc ->> 'threshold' AS DOUBLE) AS threshold,
       ts, msg_partition, msg_offset
FROM objects
WHERE clean_name IS NOT NULL AND isfinite(avg_price) AND isfinite(std_price) AND isfinite(threshold)
