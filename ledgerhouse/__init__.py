"""A bank ledger warehouse on Spark that builds daily marts and the monthly trial balance from CSV extracts."""
