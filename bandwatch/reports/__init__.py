"""Batch reports on alerts, rules, sensors, topics and late data."""
