SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM listings
