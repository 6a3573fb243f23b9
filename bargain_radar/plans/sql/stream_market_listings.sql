SELECT * FROM market_listings
