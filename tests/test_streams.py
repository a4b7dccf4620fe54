"""Test that each stream matches its batch equivalent regardless of input order and batching."""

import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    RUN_AT,
    assert_same_rows,
    date_at,
    document,
    make_fact,
    make_feed_row,
    make_df,
    make_directory_page,
    make_price_rows,
    random_walk,
    run_sql,
    collect_sorted_tuples,
    write_table,
)
from tickwright import schemas
from tickwright.models.forecasters import LinearForecaster
from tickwright.queries import market_sql, prices_sql, streams_sql
from tickwright.queries.streams import stream_return_forecasts
from tickwright.sources.store import Store
from tickwright.sources.tables import read_table, stream_table
from tickwright.streaming.filings import start_filings_stream
from tickwright.streaming.monitoring import (
    start_accuracy_stream,
    start_job_status_stream,
)
from tickwright.streaming.price_views import (
    indicator_view,
    return_forecast_view,
    risk_view,
)
from tickwright.streaming.prices import start_latest_quotes_stream, start_prices_stream

FEED_FILES = [
    [
        make_feed_row(10, "AAA", str(date_at(40)), "50", run_day=18),
        make_feed_row(11, "AAA", str(date_at(3)), "60", run_day=18),
        make_feed_row(12, "new", str(date_at(1)), "5", run_day=18),
        make_feed_row(13, "BAD", "junk"),
    ],
    [
        make_feed_row(1, "AAA", str(date_at(40)), "51", run_day=17),
        make_feed_row(9, "AAA", str(date_at(3)), "61", run_day=18),
        make_feed_row(2, "BBB", str(date_at(39)), "N/A", run_day=17),
        make_feed_row(13, "BAD", "junk"),
    ],
]
# A stub model that returns the MACD as its forecast, so it depends on the full price history.
MACD_MODEL = LinearForecaster(
    [0.0] * 12, [1.0] * 12, [float(name == "macd") for name in schemas.FEATURES], 0.0
)


@pytest.fixture
def seeded(spark, tmp_path) -> Store:
    """Return a store seeded with three tickers. New input files also land in its seed directory."""
    landing_dir = tmp_path / "landing"
    series = {
        name: random_walk(seed, 40) for seed, name in enumerate(["AAA", "BBB", "QUIET"])
    }
    write_table(landing_dir, schemas.TICKER_PRICES, make_price_rows(**series))
    write_table(landing_dir, schemas.STOCKS, [{"ticker": ticker} for ticker in series])
    lots = [
        ("P", "AAA", 1.0),
        ("P", "QUIET", 3.0),
        ("Q", "QUIET", 1.0),
        ("R", "NONE", 1.0),
    ]
    holdings = [dict(zip(schemas.HOLDINGS.columns, lot)) for lot in lots]
    write_table(landing_dir, schemas.HOLDINGS, holdings)
    return Store(spark, str(tmp_path / "store"), str(landing_dir))


def append_and_read_stream(store: Store, table, rows: list[dict]):
    """Append a file to an input table and return a streaming DataFrame over all its files."""
    write_table(store.seed, table, rows, part=f"part-{random.getrandbits(64):x}")
    return stream_table(store.spark, store.seed, table, files_per_batch=1)


def assert_matches_sql(store: Store, df, sql: str) -> None:
    assert_same_rows(df, run_sql(sql, store.seed))


@pytest.mark.parametrize(
    "files", [FEED_FILES, FEED_FILES[::-1]], ids=["late_run", "late_repeat"]
)
def test_prices_and_views_match_full_rebuild_after_every_batch(seeded, files):
    holdings = read_table(seeded.spark, seeded.seed, schemas.HOLDINGS)
    views = [indicator_view(), return_forecast_view(MACD_MODEL), risk_view(holdings)]
    latest_macd_sql = f"""
        SELECT ticker, if({market_sql.IS_COMPLETE}, macd, NULL) AS predicted_return
        FROM ({market_sql.build_indicators_sql(prices_sql.MERGED_PRICES)}) WHERE age = 0"""
    for rows in files:
        feed = append_and_read_stream(seeded, schemas.PRICE_FEED, rows)
        start_prices_stream(seeded, feed, views, RUN_AT).awaitTermination()

        assert_matches_sql(
            seeded, seeded.read(schemas.TICKER_PRICES), prices_sql.MERGED_PRICES
        )
        features = seeded.read(schemas.TECHNICAL_FEATURES).drop("created_at")
        assert_matches_sql(seeded, features, market_sql.MERGED_FEATURES)
        assert_matches_sql(
            seeded, seeded.read(schemas.CURRENT_RISK), streams_sql.CURRENT_RISK
        )
        forecasts = seeded.read(schemas.LATEST_RETURN_FORECASTS)
        assert_matches_sql(
            seeded, forecasts.select("ticker", "predicted_return"), latest_macd_sql
        )
    assert collect_sorted_tuples(
        seeded.read(schemas.PRICE_QUARANTINE), "ingest_seq"
    ) == [(13,)]
    assert seeded.read(schemas.STOCKS).count() == 4


def test_partially_failed_batch_completes_on_restart(seeded):
    view = indicator_view()

    def fail_on_changes(store, changes, run_time):
        if changes is not None:
            raise OSError("storage went away")
        view.update(store, changes, run_time)

    for rows in FEED_FILES:
        feed = append_and_read_stream(seeded, schemas.PRICE_FEED, rows)
    failing_view = replace(view, update=fail_on_changes)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        start_prices_stream(seeded, feed, [failing_view], RUN_AT).awaitTermination()
    start_prices_stream(seeded, feed, [view], RUN_AT).awaitTermination()

    assert_matches_sql(
        seeded, seeded.read(schemas.TICKER_PRICES), prices_sql.MERGED_PRICES
    )
    features = seeded.read(schemas.TECHNICAL_FEATURES).drop("created_at")
    assert_matches_sql(seeded, features, market_sql.MERGED_FEATURES)
    assert seeded.read(schemas.STOCKS).count() == 4


def test_unchanged_redelivery_does_not_rewrite_prices_or_indicators(seeded):
    def ingest_price(ingest_seq: int, run_day: int, close: str) -> list[int]:
        rows = [make_feed_row(ingest_seq, "AAA", str(date_at(3)), close, run_day)]
        feed = append_and_read_stream(seeded, schemas.PRICE_FEED, rows)
        start_prices_stream(seeded, feed, [indicator_view()], RUN_AT).awaitTermination()
        return [
            seeded.version(t)
            for t in (schemas.TICKER_PRICES, schemas.TECHNICAL_FEATURES)
        ]

    assert ingest_price(1, 17, "60") == ingest_price(3, 19, "60.0") == [1, 1]
    # The redelivery still takes precedence over an older run that arrives late.
    assert ingest_price(2, 18, "61") == [1, 1]


@pytest.mark.parametrize(
    "files", [FEED_FILES, FEED_FILES[::-1]], ids=["late_run", "late_repeat"]
)
def test_latest_quotes(seeded, files):
    for rows in files:
        start_latest_quotes_stream(
            seeded, append_and_read_stream(seeded, schemas.PRICE_FEED, rows)
        ).awaitTermination()
        quotes = seeded.read(schemas.LATEST_QUOTES).drop("ingest_seq")
        assert_matches_sql(seeded, quotes, streams_sql.LATEST_QUOTES)


def test_older_fetch_only_inserts_rows_missing_from_newer_fetch(seeded):
    write_table(seeded.seed, schemas.TICKER_DIRECTORY, [make_directory_page(1, AAA=1)])
    pages = read_table(seeded.spark, seeded.seed, schemas.TICKER_DIRECTORY)
    batches = [
        [
            document(1, fetched_day=5, Assets=[make_fact(5)]),
            document(2, fetched_day=9, body="{"),
        ],
        [
            document(
                3,
                fetched_day=2,
                Assets=[make_fact(2), make_fact(1, fy=2019)],
                Revenues=[make_fact(7)],
            )
        ],
    ]
    for rows in batches:
        documents = append_and_read_stream(seeded, schemas.COMPANY_FACTS, rows)
        start_filings_stream(seeded, pages, documents, RUN_AT).awaitTermination()
    stored = seeded.read(schemas.COMPANY_FUNDAMENTALS)
    assert collect_sorted_tuples(stored, "fiscal_year", "assets", "revenue") == [
        (2019, 1, None),
        (2020, 5, None),
    ]
    assert collect_sorted_tuples(
        seeded.read(schemas.UNREADABLE_DOCUMENTS), "doc_id"
    ) == [(2,)]


def test_newer_forecast_can_remove_a_weekly_accuracy_row(seeded):
    def make_forecast(prediction_id, day, direction, hour):
        id_fields = {"prediction_id": prediction_id, "ticker": "AAA", "model_name": "m"}
        time_fields = {
            "prediction_date": date_at(day),
            "created_at": datetime(2021, 6, 1, hour),
        }
        return {**id_fields, **time_fields, "predicted_direction": direction}

    batches = [
        ([make_forecast(1, 3, "UP", hour=5), make_forecast(2, 10, "UP", hour=5)], 2),
        (
            [make_forecast(3, 3, "FLAT", hour=6), make_forecast(4, 10, "DOWN", hour=4)],
            1,
        ),
    ]
    for rows, expected_weeks in batches:
        start_accuracy_stream(
            seeded, append_and_read_stream(seeded, schemas.MODEL_PREDICTIONS, rows)
        ).awaitTermination()
        assert seeded.read(schemas.WEEKLY_ACCURACY).count() == expected_weeks
        assert_matches_sql(
            seeded, seeded.read(schemas.WEEKLY_ACCURACY), streams_sql.WEEKLY_ACCURACY
        )


def test_late_forecast_does_not_overwrite_a_newer_update(seeded):
    for prediction_id, hour in enumerate([1, 5, 3]):
        key = {"ticker": "AAA", "prediction_date": date_at(3), "model_name": "m"}
        rows = [
            {
                "prediction_id": prediction_id,
                **key,
                "created_at": datetime(2021, 6, 1, hour),
            }
        ]
        start_accuracy_stream(
            seeded, append_and_read_stream(seeded, schemas.MODEL_PREDICTIONS, rows)
        ).awaitTermination()
    assert collect_sorted_tuples(
        seeded.read(schemas.FORECAST_OUTCOMES), "prediction_id"
    ) == [(1,)]


def test_forecast_is_scored_once_next_price_arrives(seeded):
    def ingest_forecast(prediction_id: int, day: int, direction: str) -> list[tuple]:
        forecast = {
            "prediction_id": prediction_id,
            "prediction_date": date_at(day),
            "predicted_direction": direction,
        }
        rows = [{"ticker": "AAA", "model_name": "m", **forecast}]
        start_accuracy_stream(
            seeded, append_and_read_stream(seeded, schemas.MODEL_PREDICTIONS, rows)
        ).awaitTermination()
        return collect_sorted_tuples(
            seeded.read(schemas.WEEKLY_ACCURACY), "scored_rows", "correct_rows"
        )

    assert ingest_forecast(2, day=39, direction="UP") == []
    assert ingest_forecast(1, day=39, direction="DOWN") == []
    next_price = {"ticker": "AAA", "price_date": date_at(40), "adjusted_close": 1e4}
    seeded.upsert(
        schemas.TICKER_PRICES, make_df(seeded.spark, schemas.TICKER_PRICES, next_price)
    )
    assert ingest_forecast(3, day=40, direction="UP") == [(1, 1)]
    pending = seeded.read(schemas.FORECAST_OUTCOMES).filter("actual_direction IS NULL")
    assert collect_sorted_tuples(pending, "prediction_id") == [(3,)]

    # A stale forecast is a no-op, and pending forecasts are not rewritten without new prices.
    version_before = seeded.version(schemas.FORECAST_OUTCOMES)
    assert ingest_forecast(0, day=39, direction="DOWN") == [(1, 1)]
    assert seeded.version(schemas.FORECAST_OUTCOMES) == version_before


def test_job_counts_are_idempotent_on_batch_replay(seeded, monkeypatch):
    def make_log_row(log_id, job_name, status, hour):
        created_at = datetime(2021, 6, 1, hour)
        return {
            "log_id": log_id,
            "job_name": job_name,
            "status": status,
            "created_at": created_at,
        }

    def upsert_then_fail(store, table, batch, upsert=Store.upsert):
        upsert(store, table, batch)
        raise OSError("stopped before the checkpoint")

    first_batch = [
        make_log_row(1, "a", "STARTED", 5),
        make_log_row(2, "a", "SUCCESS", 5),
        make_log_row(3, "b", "STARTED", 1),
    ]
    start_job_status_stream(
        seeded, append_and_read_stream(seeded, schemas.RUN_LOGS, first_batch)
    ).awaitTermination()
    late_logs = append_and_read_stream(
        seeded,
        schemas.RUN_LOGS,
        [make_log_row(4, "a", "FAILED", 2), make_log_row(5, "c", "done", 9)],
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Store, "upsert", upsert_then_fail)
        start_job_status_stream(seeded, late_logs).awaitTermination()
    start_job_status_stream(seeded, late_logs).awaitTermination()
    assert_matches_sql(seeded, seeded.read(schemas.JOB_STATUS), streams_sql.JOB_STATUS)
