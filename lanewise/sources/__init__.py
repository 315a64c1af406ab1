"""Readers and writers for tables, file deliveries, topics, databases and time series."""
