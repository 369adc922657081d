"""Data sources: the declared source tables and the shared scratch folder."""
