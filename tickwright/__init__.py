"""Equity analytics on Spark: prices, filings, indicators, forecasts, risk and reports."""

__version__ = "0.2.0"
