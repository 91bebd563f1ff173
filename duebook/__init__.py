"""Loan-delinquency analytics on Spark: incremental loads, quality checks, reports and models."""

from duebook.model import CLIENTS, ENTITIES, LOANS, PAYMENTS, Book

__all__ = ["CLIENTS", "ENTITIES", "LOANS", "PAYMENTS", "Book"]
