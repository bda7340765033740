"""Structured Streaming jobs that keep clean lines, daily demand and the audit current."""
