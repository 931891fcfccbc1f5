"""Reports, estimates and models on top of postings and balances."""
