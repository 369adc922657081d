"""The category target file and planning jobs based on the same sales data."""
