"""Deduplication steps used by :mod:`duebook.llm.near_duplicates`."""
