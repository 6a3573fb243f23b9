SELECT DISTINCT msg_partition, msg_offset, make_timestamp(epoch_us(ts)) AS ts,
       CASE WHEN TRY(json_type(msg_value)) = 'OBJECT' THEN msg_value END AS doc
FROM listing_records
