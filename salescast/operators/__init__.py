"""DataFrame operators: cleaning, breakdowns, series features, splits,
metrics and forecast tables."""
