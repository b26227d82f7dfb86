"""Models trained on historical data: regressions, clusters, factors and surfaces."""
