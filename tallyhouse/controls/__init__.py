"""Data quality checks on mart inputs: unbalanced postings, foreign key violations, invalid histories and bad files."""
