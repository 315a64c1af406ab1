"""Batch analysis of stored position reports (pings)."""
