"""Streaming jobs over landed payroll files (Structured Streaming)."""
