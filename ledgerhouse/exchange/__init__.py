"""Exchange of tables with external parties, as CSV files or through a database."""
