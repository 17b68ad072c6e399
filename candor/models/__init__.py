"""Model tables (tree ensembles and linear models) and how they are evaluated."""
