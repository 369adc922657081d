"""Column expressions shared by the jobs: dates, measures and text."""
