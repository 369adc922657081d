"""Campaign pricing and performance analysis."""
