"""Reports on the run log."""
