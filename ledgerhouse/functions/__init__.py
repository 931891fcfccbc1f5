"""Column expressions for money arithmetic, account attributes, CSV parsing and type conversion."""
