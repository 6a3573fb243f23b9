SELECT * FROM deal_alerts
