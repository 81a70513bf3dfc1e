"""Column expressions shared by the jobs: time parsing, event JSON, search terms."""
