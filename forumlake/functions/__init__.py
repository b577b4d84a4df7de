"""Column expressions shared by the jobs: time parsing, enrichment, text tests."""
