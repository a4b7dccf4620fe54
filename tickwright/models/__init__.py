"""Next-day forecasting: training sets, splits, estimators, scoring and evaluation."""
