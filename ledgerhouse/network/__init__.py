"""Graph analytics with accounts as nodes and postings as edges."""
