"""I/O for detail tables, landing directories, warehouse tables, databases and the run log."""
