"""Planned routes: preparation from GPX tracks, checks and fleet schedules."""
