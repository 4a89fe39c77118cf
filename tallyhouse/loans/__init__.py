"""Reports on loan deals and their payment holidays, and data quality checks for the loan sources."""
