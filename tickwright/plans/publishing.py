"""Export each stock's lookup results to files for a serving layer that runs without Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    from_json,
    nvl,
    sort_array,
    struct,
    to_json,
)

from tickwright.operators.market import get_recent_prices
from tickwright.plans import lookups
from tickwright.schemas import TICKER_PRICES
from tickwright.sources.exports import sort_for_export, with_line_numbers
from tickwright.sources.scratch import materialise, scratch_scope
from tickwright.sources.store import Store

_SUMMARY_SCHEMA = """ticker string, company_name string,
    history array<struct<price_date: date>>, fundamentals array<struct<fiscal_year: int>>"""


def publish_lookups(store: Store, limit: int = 100) -> DataFrame:
    """Overwrite the `ticker_lookups` export with one JSON line per registered stock.

    Lines are sorted by ticker. Each contains the stock's directory entry, its latest `market` row
    (or null), and the `history` (up to `limit` prices) and `fundamentals` arrays, both newest
    first. Returns the lines read back from the export, with line numbers and summary columns.
    """
    output_path = store.export_path("ticker_lookups")
    with scratch_scope(store.spark):
        # Sorting samples its input first, so materialise to avoid recomputing these expensive rows.
        documents = sort_for_export(
            materialise(_build_lookup_documents(store, limit)), ["ticker"]
        )
        documents.select("document").write.mode("overwrite").text(output_path)

    lines = with_line_numbers(store.spark.read.text(output_path))
    return lines.withColumn("read", from_json("value", _SUMMARY_SCHEMA)).selectExpr(
        "line_no",
        "read.ticker",
        "read.company_name",
        "get(read.history, 0).price_date AS latest_date",
        "size(read.history) AS history_count",
        "size(read.fundamentals) AS fundamentals_count",
        "value AS document",
    )


def _build_lookup_documents(store: Store, limit: int) -> DataFrame:
    directory = lookups.stock_directory(store)
    market = lookups.latest_market(store)
    market_struct = struct(*market.drop("ticker").columns).alias("market")
    lookup_df = directory.join(market.select("ticker", market_struct), "ticker", "left")
    array_sources = {
        "history": get_recent_prices(store.read(TICKER_PRICES), limit),
        "fundamentals": lookups.recent_fundamentals(store),
    }
    for name, df in array_sources.items():
        entry = struct(
            "row_no", struct(*df.drop("ticker", "row_no").columns).alias("row")
        )
        array_df = df.groupBy("ticker").agg(
            sort_array(collect_list(entry))["row"].alias(name)
        )
        lookup_df = lookup_df.join(array_df, "ticker", "left").withColumn(
            name, nvl(name, array())
        )
    document_struct = struct(*directory.columns, "market", *array_sources)
    document = to_json(document_struct, {"ignoreNullFields": "false"})
    return lookup_df.select("ticker", document.alias("document"))
