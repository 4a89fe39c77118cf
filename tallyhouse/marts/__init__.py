"""Data marts as pure DataFrame transformations. Each date range is one query plan; ``plans`` writes the results."""
