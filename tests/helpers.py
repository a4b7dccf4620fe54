"""Helpers for building small test tables and comparing results regardless of row order."""

import contextlib
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.schemas import PRICE_FEED, TICKER_PRICES, Table
from tickwright.sources.tables import create_dataframe

START_DATE = date(2021, 1, 1)
CREATED_AT = datetime(2021, 3, 1, 18)
RUN_AT = datetime(2021, 7, 1, 18)


def date_at(offset: int) -> date:
    """Return the date `offset` days after `START_DATE`."""
    return START_DATE + timedelta(days=offset)


def make_df(spark, table: Table, *rows: dict):
    """Build a DataFrame for `table`. Omitted columns default to null, except `created_at`."""
    return create_dataframe(
        spark, table, [{"created_at": CREATED_AT, **row} for row in rows]
    )


def make_price_rows(**closes_by_ticker) -> list[dict]:
    """Build price rows on consecutive days from a list of adjusted closes per ticker."""
    return [
        {"ticker": ticker, "price_date": date_at(offset), "adjusted_close": close}
        for ticker, closes in closes_by_ticker.items()
        for offset, close in enumerate(closes)
    ]


def make_price_df(spark, **closes_by_ticker):
    return make_df(spark, TICKER_PRICES, *make_price_rows(**closes_by_ticker))


def random_walk(seed: int, days: int, momentum: float = 0.0) -> list[float]:
    """Generate synthetic closes whose daily returns are AR(1) with coefficient `momentum`."""
    rng = random.Random(seed)
    closes, daily_return = [rng.uniform(20, 200)], 0.0
    for _ in range(days - 1):
        daily_return = momentum * daily_return + rng.gauss(0, 0.01)
        closes.append(round(closes[-1] * (1 + daily_return), 4))
    return closes


def write_table(data_dir, table: Table, rows: list[dict], part: str = "part-0") -> None:
    """Write rows as a single Parquet part file of an input table."""
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [{"created_at": CREATED_AT, **row} for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"{part}.parquet")


def make_fact(val, filed="2021-02-01", fy=2020, fp="FY", form="10-K") -> dict:
    return {"fy": fy, "fp": fp, "form": form, "filed": filed, "val": val}


def document(doc_id: int, cik: int = 1, fetched_day: int = 1, body=..., **tags) -> dict:
    """Build a company document row. Each tag is a list of USD facts or a unit-to-facts mapping."""
    if body is ...:
        units = {
            tag: u if isinstance(u, dict) else {"USD": u} for tag, u in tags.items()
        }
        body = json.dumps(
            {"facts": {"us-gaap": {tag: {"units": u} for tag, u in units.items()}}}
        )
    fetched_at = datetime(2021, 6, fetched_day)
    return {
        "doc_id": doc_id,
        "cik": f"{cik:010d}",
        "fetched_at": fetched_at,
        "body": body,
    }


def make_directory_page(page_no: int, **ciks: int) -> dict:
    """Build a directory page row that lists tickers with their CIKs."""
    entries = [
        {"cik_str": cik, "ticker": t, "title": f"{t} Inc"} for t, cik in ciks.items()
    ]
    return {"page_no": page_no, "body": json.dumps(dict(enumerate(entries)))}


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file the local session currently has on disk."""
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in manager.localDirs():
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with contextlib.suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def shuffle_bytes_since(spark, baseline: dict[Path, int]) -> int:
    return sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in baseline
    )


def make_feed_row(
    ingest_seq, ticker="AAA", raw_date="2021-06-01", close="10", run_day=17, **overrides
):
    return {
        "ingest_seq": ingest_seq,
        "run_date": date(2021, 6, run_day),
        "landed_at": CREATED_AT,
        "ticker": ticker,
        "raw_date": raw_date,
        "raw_adj_close": close,
        **overrides,
    }


def make_feed_df(spark, *rows: dict):
    return make_df(spark, PRICE_FEED, *rows)


def collect_column(df, column: str, order_by: str = "price_date") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_by_key(df, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by `key_cols`, asserting that keys are unique."""
    rows = df.collect()
    by_key = {
        r[key_cols[0]] if len(key_cols) == 1 else tuple(r[k] for k in key_cols): r
        for r in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is repeated"
    return by_key


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=repr)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each table in `data_dir` registered as a view.

    Spilling is disabled, so a runaway query fails instead of filling the disk.
    """
    with duckdb.connect() as connection:
        connection.execute("SET temp_directory = ''; SET memory_limit = '4GB'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that DataFrames or Arrow tables match in columns, types and (unordered) rows."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in actual_row.items():
            assert _values_match(
                value, expected_row[name], tolerance
            ), f"{name}: {actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in fields
        if not pa.types.is_nested(field.type)
    ]
    return table.sort_by(sort_keys).to_pylist()


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
