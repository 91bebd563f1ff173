"""Feed quality checks and audits, written as queries because Parquet enforces no constraints."""
