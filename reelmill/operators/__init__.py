"""Domain-independent DataFrame operators for ranking, statistics, graphs and forecasting."""
