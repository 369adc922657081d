"""Data sinks: CSV exports, dated report sheets and partitioned tables."""
