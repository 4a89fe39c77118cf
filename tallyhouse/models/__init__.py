"""Statistical models of the ledger and loan portfolio, trained and scored on Spark."""
