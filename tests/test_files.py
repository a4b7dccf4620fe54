import json
import math
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    RUN_AT,
    assert_same_rows,
    collect_column,
    date_at,
    make_df,
    collect_by_key,
    get_physical_plan,
    make_price_df,
    run_sql,
    collect_sorted_tuples,
)
from tickwright.functions.numbers import nullify_non_finite
from tickwright.plans.publishing import publish_lookups
from tickwright.queries import filings_sql, market_sql
from tickwright.queries.filings import export_json_records
from tickwright.queries.market import publish_ticker_lookups
from tickwright.schemas import (
    COMPANY_FUNDAMENTALS,
    PRICE_QUARANTINE,
    STOCKS,
    TICKER_PRICES,
)
from tickwright.sources import exports
from tickwright.sources.exports import read_csv, write_csv, write_csv_per_ticker
from tickwright.sources.tables import read_table

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    "back\\slash\\",
    "#hash",
    "null",
    "ticker",
    "Ωmega 株式 😀",
    "a/b=c",
]
CSV_HEADER = "ingest_seq,run_date,ticker,Date,Open,High,Low,Close,Adj Close,Volume"


def test_csv_round_trip_preserves_special_characters_empty_strings_and_nulls(
    spark, tmp_path
):
    table = STOCKS.without("created_at")
    stocks_df = make_df(
        spark, table, *({"ticker": text, "industry": text} for text in EDGE_CASE_TEXTS)
    )
    write_csv(stocks_df, str(tmp_path / "export"))
    assert_same_rows(read_csv(spark, str(tmp_path / "export"), table), stocks_df)


def test_ordered_export_caps_file_count_to_preserve_sort_order(
    spark, tmp_path, many_slices, monkeypatch
):
    monkeypatch.setattr(exports, "_MAX_ORDERED_FILES", 3)
    write_csv(spark.range(99, -1, -1), str(tmp_path / "export"), order=["id"])
    part_files = sorted(tmp_path.glob("export/*.csv"))
    ids = [int(line) for file in part_files for line in file.read_text().split()[1:]]
    assert (len(part_files), ids) == (3, list(range(100)))


def test_published_lookups_match_reference_sql_in_ticker_order(
    spark, data_root, many_slices
):
    data_dir = str(data_root / "sf0.01")

    def query_by_ticker(sql: str, order_by: str) -> dict[str, list]:
        rows_by_ticker = {}
        for row in run_sql(
            f"SELECT * FROM ({sql}) ORDER BY {order_by}", data_dir
        ).to_pylist():
            row.pop("row_no", None)
            ticker_rows = rows_by_ticker.setdefault(row.pop("ticker"), [])
            ticker_rows.append(json.loads(json.dumps(row, default=str)))
        return rows_by_ticker

    stocks = query_by_ticker(filings_sql.ENRICHED_STOCKS, "ticker")
    market = query_by_ticker(market_sql.LATEST_MARKET, "ticker")
    histories = query_by_ticker(market_sql.PRICE_HISTORY, "row_no")
    filings = query_by_ticker(filings_sql.RECENT_FILINGS, "row_no")
    lines = collect_by_key(publish_ticker_lookups(spark, data_dir), "line_no")
    assert [lines[i + 1].ticker for i in range(len(lines))] == list(stocks)
    for line in lines.values():
        history = histories.get(line.ticker, [])
        fundamentals = filings.get(line.ticker, [])
        latest_market = pytest.approx(*market[line.ticker]) if history else None
        lookup_fields = {
            "market": latest_market,
            "history": history,
            "fundamentals": fundamentals,
        }
        stock_fields = {"ticker": line.ticker, **stocks[line.ticker][0]}
        assert json.loads(line.document) == stock_fields | lookup_fields
        assert (line.history_count, line.fundamentals_count) == (
            len(history),
            len(fundamentals),
        )
        assert str(line.latest_date) == (
            history[0]["price_date"] if history else "None"
        )


def test_publishing_overwrites_previous_output(spark, store):
    store.replace(TICKER_PRICES, make_price_df(spark, A=[1.0] * 3))
    for tickers in (EDGE_CASE_TEXTS, ["A"]):
        store.replace(
            STOCKS, make_df(spark, STOCKS, *({"ticker": text} for text in tickers))
        )
        published_df = publish_lookups(store, limit=2)
        assert collect_column(published_df, "ticker", "line_no") == sorted(tickers)
    assert collect_sorted_tuples(published_df, "history_count", "latest_date") == [
        (2, date_at(2))
    ]


def test_writes_one_file_per_ticker(spark, tmp_path):
    stocks_df = make_df(
        spark, STOCKS, *({"ticker": text} for text in EDGE_CASE_TEXTS * 2)
    )
    write_csv_per_ticker(stocks_df, str(tmp_path / "export"))
    assert len(list(tmp_path.glob("export/symbol=*/*.csv"))) == len(EDGE_CASE_TEXTS)


def test_json_export_round_trips_sample_filings(spark, small_data):
    stored_df = nullify_non_finite(read_table(spark, small_data, COMPANY_FUNDAMENTALS))
    round_trip_df = export_json_records(spark, small_data).drop("record")
    assert_same_rows(round_trip_df, stored_df.drop("created_at"), tolerance=0)


def test_per_ticker_export_bypasses_sequential_file_commit(spark, tmp_path):
    stocks_df = make_df(
        spark, STOCKS, {"ticker": "A", "sector": "x, y"}, {"ticker": "B"}
    )
    write_csv_per_ticker(stocks_df, str(tmp_path / "export"))
    # Files written through Spark's commit protocol would have the job ID in their names.
    assert len(list(tmp_path.glob("export/symbol=*/part-?????.csv"))) == 2
    assert_same_rows(
        read_csv(spark, str(tmp_path / "export"), STOCKS).drop("symbol"), stocks_df
    )
