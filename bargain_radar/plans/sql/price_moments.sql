SELECT clean_name, window_start, count(*) AS n,
       sum(price) AS sum_price, sum(price * price) AS sum_squares,
       last(seq ORDER BY ts, seq) AS last_seq,
       last(item_id ORDER BY ts, seq) AS last_item_id,
       last(price ORDER BY ts, seq) AS last_price
FROM market_windows
WHERE is_priced
GROUP BY ALL
