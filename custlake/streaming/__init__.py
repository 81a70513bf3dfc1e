"""Structured Streaming jobs over the raw lake (runs arriving as new folders)."""
