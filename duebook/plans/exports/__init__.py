"""Loan book exports: full dumps, sorted output, cumulative batches and subsets."""
