"""Structured Streaming jobs that keep the application table current."""
