"""Readers: raw lake tables with declared schemas, JSON Lines documents, JDBC extracts."""
