"""Audit logging of job runs, and job health reports built on the log."""
