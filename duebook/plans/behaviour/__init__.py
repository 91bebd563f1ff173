"""Analyses of how delinquency develops over the life of a loan."""
