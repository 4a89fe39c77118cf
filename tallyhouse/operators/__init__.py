"""Shared DataFrame operations designed to handle heavily skewed keys."""
