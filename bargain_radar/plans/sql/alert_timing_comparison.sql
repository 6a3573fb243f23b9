WITH bounds AS (
    SELECT *, avg_price - std_price + 1e-9 AS bound FROM running_price_stats
)
SELECT seq, clean_name, price,
       coalesce(price <= lag(bound) OVER (PARTITION BY clean_name ORDER BY ts, seq), false)
           AS deal_behind,
       price <= bound AS deal_level,
       price <= first_value(bound) OVER (
           PARTITION BY clean_name, date_trunc('minute', ts) ORDER BY ts DESC, seq DESC
       ) AS deal_ahead
FROM bounds
QUALIFY price > 0 AND price < 999
