"""Batch jobs, grouped by report or functional area."""
