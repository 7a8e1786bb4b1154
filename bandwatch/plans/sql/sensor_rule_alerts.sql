SELECT * FROM overridden_alerts
