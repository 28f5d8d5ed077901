"""Structured Streaming jobs for incoming fetches and readings."""
