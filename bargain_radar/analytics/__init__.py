"""Reports on prices, items, sellers, alert rules and data quality."""
