"""Load CSV extracts into typed detail tables and report everything that was not loaded."""
