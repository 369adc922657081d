"""Jobs that load, merge and validate the reports' source tables."""
