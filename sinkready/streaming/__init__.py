"""Structured Streaming jobs that can be safely restarted after a stop or failure at any point."""
