"""Accounting reports on accounts, postings, turnovers and balances."""
