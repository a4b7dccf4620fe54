"""Parsing and lookups for the SEC ticker directory, which maps tickers to company IDs (CIKs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    json_tuple,
    map_values,
    posexplode,
    struct,
)

from tickwright.functions.documents import parse_json_object
from tickwright.functions.text import normalise_cik, normalise_ticker
from tickwright.operators.keyed import first_per_key


def parse_directory_entries(pages: DataFrame) -> DataFrame:
    """Return one row per entry that has a ticker and a CIK, with its position on the page.

    Unparseable pages produce no rows. Entries are parsed individually, so a malformed entry
    does not affect the others.
    """
    entries = map_values(parse_json_object(col("body"), "map<string, string>"))
    fields = json_tuple("entry", "cik_str", "ticker", "title").alias(
        "cik", "ticker", "title"
    )
    return (
        pages.select("page_no", posexplode(entries).alias("entry_pos", "entry"))
        .select("page_no", "entry_pos", fields)
        .filter(col("ticker").isNotNull() & col("cik").rlike(r"\A\d+\z"))
        .select(
            "page_no",
            "entry_pos",
            normalise_ticker(col("ticker")).alias("ticker"),
            normalise_cik(col("cik")).alias("cik"),
            col("title").alias("company_name"),
        )
    )


def get_ticker_universe(stocks: DataFrame) -> DataFrame:
    """Return the distinct registered tickers in upper case."""
    return stocks.select(normalise_ticker(col("ticker")).alias("ticker")).distinct()


def resolve_companies(tickers: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up each ticker's CIK and name from its first directory entry, or null if unmatched."""
    matches = entries.groupBy("ticker").agg(
        F.min(struct("page_no", "entry_pos", "cik", "company_name")).alias("first"),
        count("*").alias("match_count"),
    )
    return tickers.join(matches, "ticker", "left").selectExpr(
        "ticker",
        "first.cik",
        "first.company_name",
        "coalesce(match_count, 0) AS match_count",
    )


def get_latest_metadata(tickers: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each matched ticker's CIK and name. Later directory entries override earlier ones."""
    latest_entries = first_per_key(
        entries, ["ticker"], [desc("page_no"), desc("entry_pos")]
    )
    return latest_entries.join(tickers, "ticker", "left_semi").select(
        "ticker", "cik", "company_name"
    )


def enrich_stock_names(stocks: DataFrame, metadata: DataFrame) -> DataFrame:
    """Replace each registered stock's company name with its SEC name, where available."""
    official_names = metadata.selectExpr("ticker", "company_name AS official_name")
    return stocks.join(official_names, "ticker", "left").selectExpr(
        "ticker",
        "coalesce(official_name, company_name) AS company_name",
        "sector",
        "industry",
    )
