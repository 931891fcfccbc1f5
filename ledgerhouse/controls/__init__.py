"""Accounting controls: data quality checks that report discrepancies in master data, postings and marts."""
