"""Structured Streaming jobs: the transfer service and the window queries."""
