"""Validate, deduplicate and parse the raw vendor feed into one price per ticker and day."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
    substring,
    when,
    xxhash64,
)

from tickwright.functions.dates import parse_date
from tickwright.functions.numbers import (
    parse_number,
    parse_bigint,
    has_variation,
    nullify_non_finite,
)
from tickwright.functions.text import normalise_ticker
from tickwright.operators.keyed import find_changed_rows, first_per_key
from tickwright.operators.skew import SaltingPlan, repartition_by_key
from tickwright.schemas import PRICE_KEY, PRICE_VALUES

# The first day of the price history.
HISTORY_START = date(2020, 1, 1)

_RAW_PRICE_COLUMNS = {
    "open_price": "raw_open",
    "high_price": "raw_high",
    "low_price": "raw_low",
    "close_price": "raw_close",
    "adjusted_close": "raw_adj_close",
}
_DELIVERY_KEY = ("ingest_seq", "run_date", *PRICE_KEY)
# About 10 MB of raw rows, and far more than the number of days in a ticker's history.
_HOT_TICKER_DELIVERIES = 100_000

# 2^14 registers give a standard error of 0.8% in 16 kB per sketch.
_SKETCH_BITS = 14


def with_price_key(feed: DataFrame) -> DataFrame:
    """Upper-case the ticker (null if empty) and add `price_date` (null if unparseable)."""
    ticker = nullif(normalise_ticker(col("ticker")), lit(""))
    return feed.withColumns({"ticker": ticker, "price_date": _price_date()})


def parse_prices(keyed_feed: DataFrame) -> DataFrame:
    """Parse the six raw values as numbers. Unparseable values become null; no rows are dropped."""
    price_columns = [
        parse_number(col(raw)).alias(name) for name, raw in _RAW_PRICE_COLUMNS.items()
    ]
    volume = parse_bigint(col("raw_volume")).alias("volume")
    return keyed_feed.select(*_DELIVERY_KEY, *price_columns, volume)


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Return the valid rows, with the price key added and the values still unparsed."""
    return with_price_key(feed.filter(_reject_reason().isNull()))


def find_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid rows with their original values and a rejection `reason`."""
    return (
        feed.withColumn("reason", _reject_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def delivery_precedence() -> Column:
    """Build a sort key that is highest for the first delivery of the latest run."""
    return struct("run_date", bitwise_not("ingest_seq").alias("earliness"))


def deduplicate_prices(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per ticker and day, then parse only the remaining rows."""
    return parse_prices(
        first_per_key(valid_rows, PRICE_KEY, _delivery_precedence_order())
    )


def repartition_deliveries(valid_rows: DataFrame) -> DataFrame:
    """Repartition by ticker so that deduplication and the merge share one shuffle.

    Hot tickers are deduplicated first, so no single task receives all of their deliveries.
    """
    salting = SaltingPlan(valid_rows, ["ticker"], _HOT_TICKER_DELIVERIES)
    if salting.splits_any:
        regular_rows, hot_rows = salting.divide(valid_rows)
        valid_rows = regular_rows.union(
            first_per_key(hot_rows, PRICE_KEY, _delivery_precedence_order())
        )
    return repartition_by_key(valid_rows, "ticker")


def get_latest_quotes(valid_rows: DataFrame) -> DataFrame:
    """Return the highest-precedence price for each ticker's latest date."""
    order = [desc("price_date"), *_delivery_precedence_order()]
    return parse_prices(first_per_key(valid_rows, ["ticker"], order))


def get_first_deliveries(valid_rows: DataFrame) -> DataFrame:
    """Return the first delivery per run, ticker and day, with a count and a conflict flag."""
    conflicts = [
        coalesce(has_variation(name), lit(False)) | has_variation(isnull(name))
        for name in PRICE_VALUES
    ]
    return (
        parse_prices(valid_rows)
        .distinct()
        .groupBy("run_date", *PRICE_KEY)
        .agg(
            F.min("ingest_seq").alias("ingest_seq"),
            *(min_by(name, "ingest_seq").alias(name) for name in PRICE_VALUES),
            count("*").alias("deliveries"),
            reduce(or_, conflicts).alias("has_conflict"),
        )
    )


def find_new_stocks(rows: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the tickers in `rows` missing from `stocks`, with null name, sector and industry."""
    new_tickers = rows.select("ticker").distinct().join(stocks, "ticker", "left_anti")
    return new_tickers.selectExpr(
        "ticker", "NULL AS company_name", "NULL AS sector", "NULL AS industry"
    )


def find_tickers_without_prices(tickers: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Return the tickers that have no valid rows, with `reason` set to `no_prices`."""
    missing_tickers = tickers.join(
        valid_rows.select("ticker").distinct(), "ticker", "left_anti"
    )
    return missing_tickers.selectExpr("ticker", "'no_prices' AS reason")


def summarise_corrections(
    deduplicated_prices: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count the rows per ticker that a load would insert, update or leave unchanged.

    `recompute_from` is the first date whose indicators would become stale.
    """
    values = struct(*PRICE_VALUES)
    stored_prices = nullify_non_finite(prices).select(
        *PRICE_KEY, values.alias("stored")
    )
    is_new = col("stored").isNull()
    is_unchanged = values.eqNullSafe(col("stored"))
    close_changed = ~col("adjusted_close").eqNullSafe(col("stored.adjusted_close"))
    return (
        deduplicated_prices.join(stored_prices, list(PRICE_KEY), "left")
        .groupBy("ticker")
        .agg(
            count_if(is_new).alias("inserted_rows"),
            count_if(~is_new & ~is_unchanged).alias("changed_rows"),
            count_if(is_unchanged).alias("unchanged_rows"),
            F.min(when(is_new | close_changed, col("price_date"))).alias(
                "recompute_from"
            ),
        )
    )


def find_changed_prices(deduplicated_prices: DataFrame, prices: DataFrame) -> DataFrame:
    """Return new or changed prices. `moves_close` flags new rows and changed adjusted closes."""
    changed_prices = find_changed_rows(
        deduplicated_prices, prices, PRICE_KEY, PRICE_VALUES
    )
    close_changed = expr(
        "stored IS NULL OR adjusted_close IS DISTINCT FROM stored.adjusted_close"
    )
    return changed_prices.withColumn("moves_close", close_changed).drop("stored")


def summarise_price_changes(changed_prices: DataFrame) -> DataFrame:
    """Count `find_changed_prices` rows per ticker and find the first date with stale indicators."""
    return changed_prices.groupBy("ticker").agg(
        count("*").alias("stale_price_rows"),
        expr("min(price_date) FILTER (WHERE moves_close) AS recompute_from"),
    )


def estimate_coverage_by_run(feed: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct counts per refresh run.

    Only HyperLogLog sketches are shuffled, not the distinct values.
    """
    is_accepted = col("is_accepted")

    def estimate_distinct(*columns: str) -> Column:
        sketch = hll_sketch_agg(when(is_accepted, xxhash64(*columns)), _SKETCH_BITS)
        return hll_sketch_estimate(sketch)

    return (
        with_price_key(feed.withColumn("is_accepted", _reject_reason().isNull()))
        .groupBy("run_date")
        .agg(
            count("*").alias("feed_rows"),
            count_if(is_accepted).alias("accepted_rows"),
            estimate_distinct("ticker").alias("approx_tickers"),
            estimate_distinct(*PRICE_KEY).alias("approx_ticker_days"),
        )
    )


def _delivery_precedence_order() -> list[Column]:
    return [desc("run_date"), asc("ingest_seq")]


def _price_date() -> Column:
    # Ignore any time and zone offset after the date; they never change the trading day.
    return parse_date(substring("raw_date", 1, 10))


def _reject_reason() -> Column:
    # For rows that pass the `bad_date` check, a cheap cast gives the same date as strict parsing.
    price_date = substring("raw_date", 1, 10).try_cast("date")
    return (
        when(expr("ticker IS NULL OR ticker = ''"), "no_ticker")
        .when(_price_date().isNull(), "bad_date")
        .when(price_date < HISTORY_START, "before_start")
        # The market hasn't closed yet on the run date.
        .when(price_date >= col("run_date"), "not_before_run")
    )
