"""Structured Streaming jobs that consume the live ping topic and incoming files."""
