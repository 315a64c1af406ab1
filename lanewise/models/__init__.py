"""Trained models and forecasts."""
