"""DataFrame-in, DataFrame-out operators: preparation, scoring, grids, curves, metrics,
Shapley contributions, tree segments, importance, training and request handling."""
