SELECT seq, ts, item_id, newest_ts, (epoch_us(newest_ts) - epoch_us(ts)) // 1000000 AS late_seconds
FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS newest_ts
    FROM utc_listings
)
WHERE ts < newest_ts - INTERVAL 20 MINUTE
