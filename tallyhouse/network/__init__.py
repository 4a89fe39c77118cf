"""Graph analyses of payments between accounts and relationships between borrowers."""
