SELECT * FROM price_stats
