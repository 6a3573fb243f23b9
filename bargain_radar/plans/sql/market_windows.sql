SELECT *, date_trunc('hour', ts) - to_hours(unnest(range(6))) AS window_start FROM market_listings
