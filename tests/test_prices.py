import math
from datetime import date

import pytest

from tests.helpers import (
    RUN_AT,
    assert_same_rows,
    date_at,
    make_feed_df,
    make_feed_row,
    make_df,
    collect_by_key,
    get_physical_plan,
    make_price_df,
    run_sql,
    collect_sorted_tuples,
)
from tickwright.operators.price_checks import find_price_gaps, compute_price_quality
from tickwright.operators.price_feed import (
    accepted_rows,
    summarise_corrections,
    estimate_coverage_by_run,
    get_first_deliveries,
    find_rejected_rows,
    deduplicate_prices,
)
from tickwright.queries.prices import approx_feed_coverage
from tickwright.queries.prices_sql import TYPED_FEED
from tickwright.schemas import (
    PRICE_QUARANTINE,
    SKIPPED_TICKERS,
    STOCKS,
    TICKER_PRICES,
)


def test_every_row_is_either_accepted_or_rejected(spark):
    feed = make_feed_df(
        spark,
        make_feed_row(1, ticker=None, raw_date="junk"),
        make_feed_row(2, ticker=""),
        make_feed_row(2, ticker=""),
        make_feed_row(3, raw_date="2021-02-30"),
        make_feed_row(4, raw_date=None),
        make_feed_row(5, raw_date="2019-12-31"),
        make_feed_row(6, raw_date="2021-06-17"),
        make_feed_row(
            7, ticker="aaa ", raw_date="2020-01-01 00:00:00+09:00", close="N/A"
        ),
    )
    reasons = [
        "no_ticker",
        "no_ticker",
        "bad_date",
        "bad_date",
        "before_start",
        "not_before_run",
    ]
    assert collect_sorted_tuples(
        find_rejected_rows(feed), "ingest_seq", "reason"
    ) == list(enumerate(reasons, 1))
    assert collect_sorted_tuples(accepted_rows(feed), "ticker", "price_date") == [
        ("AAA ", date(2020, 1, 1))
    ]


def test_deduplication_keeps_first_delivery_of_latest_run_including_nulls(spark):
    feed = make_feed_df(
        spark,
        make_feed_row(1, close="1", run_day=17),
        make_feed_row(3, close="3", run_day=18),
        make_feed_row(2, ticker="aaa", close=None, run_day=18),
        make_feed_row(4, close="4", run_day=17),
    )
    deduplicated = deduplicate_prices(accepted_rows(feed))
    assert collect_sorted_tuples(deduplicated, "ingest_seq", "adjusted_close") == [
        (2, None)
    ]


def test_deliveries_conflict_only_when_typed_values_differ(spark):
    feed = make_feed_df(
        spark,
        *[make_feed_row(1, "SAME", close="10")] * 2,
        make_feed_row(2, "SAME", close=" 1.0e1", raw_open="N/A"),
        make_feed_row(3, "NULL", close=None),
        make_feed_row(4, "NULL", close="10"),
        make_feed_row(5, "DIFFER", close="10"),
        make_feed_row(6, "DIFFER", close="11"),
    )
    first_deliveries = get_first_deliveries(accepted_rows(feed))
    assert collect_sorted_tuples(
        first_deliveries, "ticker", "adjusted_close", "deliveries", "has_conflict"
    ) == [
        ("DIFFER", 10.0, 2, True),
        ("NULL", None, 2, True),
        ("SAME", 10.0, 2, False),
    ]


def test_only_inserts_and_changed_closes_make_indicators_stale(spark):
    stored = make_price_df(spark, AAA=[math.nan, 10.0, 10.0], BBB=[10.0])
    feed = make_feed_df(
        spark,
        make_feed_row(1, raw_date=str(date_at(0)), close=None),
        make_feed_row(2, raw_date=str(date_at(1)), raw_volume="5"),
        make_feed_row(3, raw_date=str(date_at(2)), close="11"),
        make_feed_row(4, raw_date=str(date_at(3)), close=None),
        make_feed_row(5, "BBB", raw_date=str(date_at(0))),
    )
    corrections = summarise_corrections(deduplicate_prices(accepted_rows(feed)), stored)
    assert collect_sorted_tuples(corrections) == [
        ("AAA", 1, 2, 1, date_at(2)),
        ("BBB", 0, 0, 1, None),
    ]


def test_quality_counts_missing_days_against_other_tickers_trading_days(spark):
    prices = make_price_df(
        spark, FULL=[1.0, 0.0, math.inf, None], GAPPY=[1.0, 9.0, 9.0, 1.0]
    )
    stocks = make_df(spark, STOCKS, {"ticker": "FULL"}, {"ticker": "NONE"})
    quality = compute_price_quality(
        prices.filter("adjusted_close IS DISTINCT FROM 9"), stocks
    )
    count_columns = ("missing_days", "missing_close_rows", "nonpositive_close_rows")
    assert collect_sorted_tuples(
        quality, "ticker", "is_registered", "total_rows", *count_columns
    ) == [
        ("FULL", True, 4, 0, 2, 1),
        ("GAPPY", False, 2, 2, 0, 0),
        ("NONE", True, 0, 0, 0, 0),
    ]


def test_gaps_are_limited_to_each_tickers_date_range(spark):
    closes = {
        "FULL": [1.0, 1.0, 1.0, 9.0, 1.0, 1.0, 1.0],
        "GAPPY": [9.0, 1.0, 9.0, 9.0, 9.0, 1.0],
    }
    prices = make_price_df(spark, **closes).filter("adjusted_close = 1")
    # No ticker trades on day 3, and days 0 and 6 are outside GAPPY's date range.
    assert collect_sorted_tuples(find_price_gaps(prices)) == [
        ("GAPPY", date_at(2), date_at(5), 2)
    ]


def test_approximate_coverage_is_within_tolerance_of_exact_counts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_sql = f"""
        SELECT run_date, count(*), count(*) FILTER (reason IS NULL),
               count(DISTINCT ticker) FILTER (reason IS NULL),
               count(DISTINCT (ticker, price_date)) FILTER (reason IS NULL)
        FROM ({TYPED_FEED}) GROUP BY run_date"""
    estimates = collect_by_key(approx_feed_coverage(spark, data_dir), "run_date")
    for row in run_sql(exact_sql, data_dir).to_pylist():
        expected = tuple(row.values())
        assert estimates[row["run_date"]][:3] == expected[:3]
        assert estimates[row["run_date"]][3:] == pytest.approx(expected[3:], rel=0.03)


def test_coverage_is_zero_when_all_rows_are_rejected(spark):
    coverage = estimate_coverage_by_run(
        make_feed_df(spark, make_feed_row(1, raw_date=""))
    )
    assert collect_sorted_tuples(coverage) == [(date(2021, 6, 17), 1, 0, 0, 0)]
