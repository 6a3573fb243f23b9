SELECT * FROM recent_alerts
