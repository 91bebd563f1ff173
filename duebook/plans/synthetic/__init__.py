"""Synthetic portfolios of any size. Output is deterministic per seed, regardless of partitioning."""
