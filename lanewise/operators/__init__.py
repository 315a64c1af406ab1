"""Reusable distributed operators with no report-specific logic."""
