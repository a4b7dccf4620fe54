"""Queries for the per-ticker reports and their underlying data."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.keyed import Tickers
from tickwright.plans.reports import read_context, read_reports, write_reports
from tickwright.queries.workspace import create_seeded_store
from tickwright.reports.context import PART_FLAGS


def report_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's market snapshot, latest filing and ratios, best models and latest risk."""
    return read_context(create_seeded_store(spark, data_dir)).drop(*PART_FLAGS)


def ticker_reports(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Write a Markdown report for each registered ticker and return the stored reports."""
    store = create_seeded_store(spark, data_dir)
    write_reports(store, tickers)
    return read_reports(store, tickers)
