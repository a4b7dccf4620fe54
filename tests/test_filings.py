import json
import math
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    RUN_AT,
    collect_column,
    date_at,
    document,
    make_fact,
    make_df,
    collect_by_key,
    make_directory_page,
    make_price_df,
    collect_sorted_tuples,
)
from tickwright.operators.directory import (
    get_latest_metadata,
    parse_directory_entries,
    resolve_companies,
    get_ticker_universe,
)
from tickwright.operators.facts import (
    select_preferred_series,
    flatten_facts,
    get_latest_documents,
    pivot_figures,
    find_restatements,
)
from tickwright.schemas import (
    COMPANY_FACTS,
    COMPANY_FUNDAMENTALS,
    SKIPPED_TICKERS,
    STOCKS,
    TICKER_DIRECTORY,
)

FEBRUARY, MARCH = "2021-02-01", "2021-03-01"


def make_stocks_df(spark, *tickers):
    return make_df(spark, STOCKS, *({"ticker": ticker} for ticker in tickers))


def make_filing(
    year, period="FY", form="10-K", filed_date=None, ticker="A", **figures
) -> dict:
    key_fields = {"fiscal_year": year, "fiscal_period": period, "form_type": form}
    return {"ticker": ticker, **key_fields, "filed_date": filed_date, **figures}


def test_directory_entry_positions_follow_source_order(spark):
    # A synthetic page with duplicate keys and malformed entries, plus a truncated copy.
    body = """{"9": {"cik_str": 12, "ticker": "aa ", "title": "Caf\\u00e9 \\"A\\""},
               "9": {"ticker": "NOCIK"}, "x": 5, "1": {"cik_str": 1.5, "ticker": "HALF"},
               "0": {"cik_str": 12345678901, "ticker": "BB", "title": null}}"""
    pages = [
        {"page_no": 1, "body": body},
        {"page_no": 2, "body": body[:-1]},
        {"page_no": 3},
    ]
    assert collect_sorted_tuples(
        parse_directory_entries(make_df(spark, TICKER_DIRECTORY, *pages))
    ) == [
        (1, 0, "AA ", "0000000012", 'Café "A"'),
        (1, 4, "BB", "12345678901", None),
    ]


def test_lookup_uses_first_entry_and_metadata_uses_last(spark):
    entries_df = parse_directory_entries(
        make_df(
            spark,
            TICKER_DIRECTORY,
            make_directory_page(2, A=2, Z=9),
            make_directory_page(1, a=1),
        )
    )
    tickers_df = get_ticker_universe(make_stocks_df(spark, "A", "a", "B"))
    assert collect_sorted_tuples(resolve_companies(tickers_df, entries_df)) == [
        ("A", "0000000001", "a Inc", 2),
        ("B", None, None, 0),
    ]
    assert collect_sorted_tuples(get_latest_metadata(tickers_df, entries_df)) == [
        ("A", "0000000002", "A Inc")
    ]


def test_keeps_only_latest_document_even_if_unreadable(spark):
    documents_df = make_df(
        spark,
        COMPANY_FACTS,
        document(1, cik=1, fetched_day=2, Assets=[make_fact(1)]),
        document(2, cik=1, fetched_day=2, Assets=[make_fact(2)]),
        document(3, cik=1, fetched_day=1, Assets=[make_fact(3)]),
        document(4, cik=2, fetched_day=1, Assets=[make_fact(4)]),
        document(5, cik=2, fetched_day=2, body=None),
    )
    assert collect_sorted_tuples(
        flatten_facts(get_latest_documents(documents_df)), "val"
    ) == [(2.0,)]


def test_invalid_field_becomes_null_without_affecting_others(spark):
    facts = [
        make_fact("many", fy=2020.5),
        {},
        make_fact(7, filed="2021-02-30", fy={"a": 1}),
        make_fact(1e400),
    ]
    flattened_df = flatten_facts(
        make_df(spark, COMPANY_FACTS, document(1, Anything={"EUR": facts}))
    )
    assert collect_sorted_tuples(flattened_df, "pos", "fy", "fp", "filed", "val") == [
        (0, None, "FY", date(2021, 2, 1), None),
        (1, None, None, None, None),
        (2, None, "FY", None, 7.0),
        (3, 2020, "FY", date(2021, 2, 1), None),
    ]


def test_malformed_json_node_affects_only_its_subtree(spark):
    tags = {
        "Revenues": 5,
        "Liabilities": {"units": []},
        "Assets": {"units": {"EUR": {"fy": 2020}, "USD": [3, None, make_fact(7)]}},
    }
    malformed_doc = document(1, body=json.dumps({"facts": {"us-gaap": tags}}))
    documents_df = make_df(
        spark, COMPANY_FACTS, malformed_doc, document(2, cik=2, body='{"facts": []}')
    )
    assert collect_sorted_tuples(flatten_facts(documents_df), "pos", "val") == [
        (0, None),
        (1, None),
        (2, 7.0),
    ]
    series_df = select_preferred_series(documents_df)
    assert collect_sorted_tuples(series_df, "doc_id", "is_readable", "tag") == [
        (1, True, "Assets"),
        (2, True, None),
    ]


def test_pivot_rules(spark):
    income = {"NetIncomeLoss": [make_fact(10, FEBRUARY)]}
    cases = [
        ({"Revenues": [make_fact(100), make_fact(110)]}, (110, None)),
        (
            {
                "Revenues": [
                    make_fact(120, MARCH),
                    make_fact(100, FEBRUARY),
                    make_fact(90, None),
                ]
            },
            (120, None),
        ),
        (
            {"Revenues": [make_fact(100, FEBRUARY), make_fact(None, MARCH)]},
            (None, None),
        ),
        ({"Revenues": [make_fact(120, MARCH)], **income}, (120, None)),
        (
            {
                "Revenues": [make_fact(100, FEBRUARY)],
                "NetIncomeLoss": [make_fact(10, MARCH)],
            },
            (100, 10),
        ),
        (
            {
                "Revenues": [make_fact(100, None)],
                "NetIncomeLoss": [make_fact(10, None)],
            },
            (100, 10),
        ),
        (
            {
                "Revenues": [make_fact(100, FEBRUARY)],
                "NetIncomeLoss": [make_fact(10, None)],
            },
            (100, None),
        ),
        (
            {"Revenues": {"EUR": [make_fact(1)]}, "SalesRevenueNet": [make_fact(90)]},
            (90, None),
        ),
        (
            {"Revenues": {"shares": [make_fact(1)], "USD/shares": [make_fact(2)]}},
            (2, None),
        ),
        ({"Revenues": [], "SalesRevenueNet": [make_fact(90)], **income}, (None, 10)),
        (
            {
                "Revenues": [make_fact(1, form="10-K/A"), make_fact(1, fy=None)],
                **income,
            },
            (None, 10),
        ),
    ]
    documents = [document(doc_id, **tags) for doc_id, (tags, _) in enumerate(cases)]
    series_df = select_preferred_series(make_df(spark, COMPANY_FACTS, *documents))

    rows = collect_by_key(pivot_figures(series_df), "doc_id")
    actual = [
        (rows[doc_id].revenue, rows[doc_id].net_income) for doc_id in range(len(cases))
    ]
    assert actual == [expected for _, expected in cases]

    recovered_df = pivot_figures(series_df, independent_fields=True).filter(
        "recovered_fields = 1"
    )
    assert collect_sorted_tuples(recovered_df, "doc_id", "net_income") == [
        (3, 10),
        (6, 10),
    ]


def test_restatements_compare_same_period_across_successive_filings(spark):
    def make_period_fact(value, filed_day: int, period_start: str) -> dict:
        return make_fact(value, str(date_at(filed_day))) | {
            "start": period_start,
            "end": "2020-12-31",
        }

    quarterly = [
        make_period_fact(value, n, "2020-10-01")
        for n, value in enumerate([10, 11, None, 10])
    ]
    annual = [make_period_fact(40, n, "2020-01-01") for n in range(4)]
    # The period listed last alternates between filings; the quarterly value reverts to its original.
    shuffled_facts = [
        annual[0],
        quarterly[1],
        quarterly[3],
        quarterly[0],
        *annual[1:],
        quarterly[2],
    ]
    documents_df = make_df(spark, COMPANY_FACTS, document(1, Revenues=shuffled_facts))
    restatements_df = find_restatements(
        select_preferred_series(documents_df, with_spans=True)
    )
    columns = (
        "previous_filed",
        "restated_filed",
        "previous_value",
        "restated_value",
        "period_start",
    )
    assert collect_sorted_tuples(restatements_df, *columns) == [
        (date_at(0), date_at(1), 10, 11, date(2020, 10, 1)),
        (date_at(1), date_at(3), 11, 10, date(2020, 10, 1)),
    ]
