"""Deal ranking and the related analysis and deal selection jobs."""
