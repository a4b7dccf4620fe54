import json
import os
import time
from pathlib import Path

import pytest

from tests.helpers import (
    date_at,
    document,
    make_fact,
    make_feed_row,
    make_df,
    make_directory_page,
    make_price_df,
    random_walk,
    collect_sorted_tuples,
    write_table,
)
from tickwright import schemas
from tickwright.cli import main


@pytest.fixture
def command(store, capsys):
    def run_cli(*args) -> list[str]:
        main(["--store", store.root, *map(str, args)])
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_end_to_end_from_landing_files_to_report(store, command, tmp_path):
    # Synthetic landing files for one company.
    lines = [
        f"{date_at(n)},,,,,{close},100" for n, close in enumerate(random_walk(1, 60))
    ]
    header = "Date,Open,High,Low,Close,Adj Close,Volume"
    landing_files = {
        "prices/ticker=acme/history.csv": "\n".join([header, *lines]),
        "directory/tickers.json": make_directory_page(0, ACME=7)["body"],
        "documents/CIK7.json": document(
            0, Revenues=[make_fact(200)], NetIncomeLoss=[make_fact(50)]
        )["body"],
    }
    for name, text in landing_files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    write_table(
        tmp_path, schemas.HOLDINGS, [{"portfolio_name": "Solo", "ticker": "ACME"}]
    )

    command("init")
    command("load-prices", "--files", "--landing", tmp_path, "--end", date_at(50))
    command("build-indicators")
    command("load-filings", "--files", "--landing", tmp_path, "--no-ticker-files")
    command("risk", "--landing", tmp_path, "--medium-from", 0, "--high-from", 0)
    command("curves", "--landing", tmp_path)
    command("reports")

    report = json.loads(*command("show", "report", "--tickers", "acme"))[
        "report_markdown"
    ]
    for expected_text in (
        f"Newest trading day: {date_at(49)}",
        "Net margin: 0.25",
        "Risk level: HIGH",
    ):
        assert expected_text in report
    expected_stock = {
        "ticker": "ACME",
        "company_name": "ACME Inc",
        "sector": None,
        "industry": None,
    }
    assert json.loads(*command("show", "stocks")) == expected_stock
    assert len(command("show", "history", "--limit", 3)) == 3
    expected_by_args = {
        ("indicator-checks",): ("total_rows", 50),
        ("newest-indicators", "--limit", 1): ("price_date", str(date_at(49))),
        ("snapshot", "--tickers", "acme"): ("recent_rows", 30),
        ("filings",): ("revenue", 200),
        ("ratios",): ("net_margin", 0.25),
        ("table", "sec_company_metadata"): ("cik", "0000000007"),
    }
    for args, (name, value) in expected_by_args.items():
        assert json.loads(*command("show", *args))[name] == value
    assert command("show", "price-gaps") == []
    max_drawdown = json.loads(*command("show", "drawdowns", "--rows", 1))["depth"]
    assert max_drawdown == pytest.approx(
        json.loads(*command("show", "risk"))["max_drawdown"]
    )
    assert store.read(schemas.PORTFOLIO_CURVES).count() == 49
    assert not Path(store.export_path("loaded_filings_by_ticker")).exists()


def test_show_prints_all_rows_in_order(spark, store, command, many_slices):
    tickers = [f"T{i * 37 % 150:03d}" for i in range(150)]
    store.replace(
        schemas.STOCKS,
        make_df(spark, schemas.STOCKS, *({"ticker": t} for t in tickers)),
    )
    store.replace(
        schemas.TICKER_PRICES, make_price_df(spark, B=[1.0] * 250, A=[1.0] * 2)
    )

    def get_output_column(column: str, *args) -> list:
        return [json.loads(line)[column] for line in command("show", *args)]

    assert get_output_column("ticker", "stocks") == sorted(tickers)
    assert get_output_column("ticker", "stocks", "--rows", 2) == ["T000", "T001"]
    expected_dates = [str(date_at(i)) for i in (1, 0, *range(249, 49, -1))]
    assert get_output_column("price_date", "history", "--limit", 200) == expected_dates


def test_show_served_lists_initial_models(spark, store, command):
    store.replace(schemas.TICKER_PRICES, make_price_df(spark, A=random_walk(1, 100)))
    assert [json.loads(line)["model_exists"] for line in command("show", "served")] == [
        False
    ] * 2
    command("first-models")
    served_models = [json.loads(line) for line in command("show", "served")]
    model_summaries = [(row["model_name"], row["train_rows"]) for row in served_models]
    assert model_summaries == [("logistic_regression", 70), ("ridge_regression", 69)]
    assert all(Path(row["model_path"]).is_dir() for row in served_models)
    assert [json.loads(line)["model_saved"] for line in command("show", "models")] == [
        True
    ] * 2


def test_streaming_ingest_then_compaction(store, command, tmp_path):
    other_ticker_rows = [make_feed_row(i, f"T{i}", close="5") for i in range(9)]
    write_table(
        tmp_path,
        schemas.PRICE_FEED,
        [make_feed_row(17, close="10"), *other_ticker_rows],
        part="run-17",
    )
    write_table(
        tmp_path,
        schemas.PRICE_FEED,
        [make_feed_row(18, close="11", run_day=18)],
        part="run-18",
    )
    os.utime(tmp_path / "price_feed.parquet" / "run-17.parquet", (0, time.time() - 60))
    command("follow", "prices", "--landing", tmp_path, "--files-per-batch", 1)

    expirable_dirs = {
        Path(path) for path in command("--buckets", 1, "compact", "ticker_prices")
    }
    (active_dir,) = (
        set(Path(store.path("tables", "ticker_prices")).glob("*/*/year=*"))
        - expirable_dirs
    )
    assert "commit=00000003" in str(active_dir)
    closes = collect_sorted_tuples(store.read(schemas.TICKER_PRICES), "adjusted_close")
    assert closes == [(11.0,)] + [(5.0,)] * 9
