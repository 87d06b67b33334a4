"""End-to-end jobs that take DataFrames and commit tables. Every job is safe to rerun after an interruption."""
