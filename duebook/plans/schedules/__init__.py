"""Repayment schedules and detection of missed instalments, which payment records do not show."""
