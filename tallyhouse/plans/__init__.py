"""ETL jobs that compute results, write warehouse tables and record their runs in the audit log."""
