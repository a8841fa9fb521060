"""Structured Streaming jobs fed by station files as they land in a folder."""
