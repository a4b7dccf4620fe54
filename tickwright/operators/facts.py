"""Transform company facts JSON documents into one row of financial metrics per filing.

Documents are nested as `facts -> taxonomy -> tag -> units -> unit -> [fact]`. Only the `us-gaap`
taxonomy is read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    create_map,
    desc,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    inline_outer,
    isnotnull,
    lag,
    lit,
    map_values,
    max_by,
    posexplode,
    to_json,
    transform,
    transform_values,
)

from tickwright.functions.dates import parse_date
from tickwright.functions.documents import (
    is_json_object,
    parse_json_members,
    parse_json_object,
)
from tickwright.functions.numbers import finite_or_null
from tickwright.operators.keyed import first_per_key, filter_by_keys
from tickwright.operators.skew import skew_join, repartition_by_key
from tickwright.schemas import FINANCIAL_METRICS
from tickwright.sources.scratch import broadcast_if_small

# Candidate us-gaap tags for each metric and the supported units, both in priority order.
FIGURE_TAGS = {
    "revenue": (
        "Revenues",
        "RevenueFromContractWithCustomerExcludingAssessedTax",
        "SalesRevenueNet",
    ),
    "net_income": ("NetIncomeLoss",),
    "assets": ("Assets",),
    "liabilities": ("Liabilities",),
    "stockholders_equity": (
        "StockholdersEquity",
        "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
    ),
    "operating_cash_flow": (
        "NetCashProvidedByUsedInOperatingActivities",
        "NetCashProvidedByUsedInOperatingActivitiesContinuingOperations",
    ),
    "eps_basic": ("EarningsPerShareBasic",),
    "eps_diluted": ("EarningsPerShareDiluted",),
}
UNITS = ("USD", "USD/shares", "shares")

# Annual and quarterly reports. Amendments such as 10-K/A are excluded.
REPORT_FORMS = ("10-K", "10-Q")

_DOCUMENT_KEY = ("cik", "fetched_at", "doc_id")
_PERIOD_KEY = ("fiscal_year", "fiscal_period", "form_type")
_FACT_FIELDS = "fy: int, fp: string, form: string, filed: string, val: double"
_FACT_FIELDS_WITH_SPAN = f"{_FACT_FIELDS}, start: string, end: string"
_TICKERS_PER_SALT = 10_000


def get_latest_documents(
    documents: DataFrame, companies: DataFrame | None = None
) -> DataFrame:
    """Return the latest fetched document per company, optionally filtered to `companies`.

    Selection uses only the three key columns, so malformed documents are included and bodies can
    be parsed without a shuffle. The result is repartitioned only if the scan has too few
    partitions to use the whole cluster.
    """
    latest_first = [desc("fetched_at"), desc("doc_id")]
    latest_keys = first_per_key(documents.select(*_DOCUMENT_KEY), ["cik"], latest_first)
    if companies is not None:
        latest_keys = filter_by_keys(latest_keys, companies.select("cik").distinct())
    latest_df = filter_by_keys(
        documents, broadcast_if_small(latest_keys.select("doc_id"))
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return (
        latest_df
        if documents.rdd.getNumPartitions() >= parallelism
        else repartition_by_key(latest_df, "doc_id")
    )


def find_malformed_documents(documents: DataFrame) -> DataFrame:
    """Return the documents whose body is not a single complete JSON object."""
    return documents.filter(~is_json_object(col("body")))


def flatten_facts(documents: DataFrame) -> DataFrame:
    """Flatten all tags and units to one row per fact, with its array index in `pos`."""
    series = documents.select(
        "cik", explode(_parse_all_tags()).alias("tag", "reported")
    ).select("cik", "tag", explode("reported.units").alias("unit", "facts"))
    return _explode_facts(series, "cik", "tag", "unit")


def fact_count() -> Column:
    """Count the rows that `flatten_facts` would produce for a document's `body`."""
    fact_arrays = transform(
        map_values(_parse_all_tags()), lambda tag: map_values(tag.units)
    )
    facts = flatten(array_compact(flatten(array_compact(fact_arrays))))
    return coalesce(array_size(facts), lit(0)).cast("bigint")


def select_preferred_series(
    documents: DataFrame, with_spans: bool = False
) -> DataFrame:
    """Select the preferred `facts` array for each document and metric (`field`).

    The highest-priority tag with a supported unit is used, even if its array is empty or has no
    valid facts. A document with no match keeps one row with a null `field` to preserve its
    `is_readable` flag. The parser skips tags that map to no metric, and reads each fact's
    `start` and `end` only if `with_spans` is set.
    """
    tag_schema = _tag_schema(_FACT_FIELDS_WITH_SPAN if with_spans else _FACT_FIELDS)
    tag_fields = ", ".join(
        f"{tag}: {tag_schema}" for tags in FIGURE_TAGS.values() for tag in tags
    )
    preferred_series = array_compact(
        array(*(_preferred_series(metric) for metric in FIGURE_TAGS))
    )
    return (
        documents.select(
            *_DOCUMENT_KEY,
            _parse_document(col("body"), f"struct<{tag_fields}>").alias("content"),
        )
        .select(
            *_DOCUMENT_KEY,
            isnotnull("content").alias("is_readable"),
            preferred_series.alias("choices"),
        )
        .select(*_DOCUMENT_KEY, "is_readable", inline_outer("choices"))
    )


def pivot_figures(series: DataFrame, independent_fields: bool = False) -> DataFrame:
    """Pivot facts to one row of eight metrics per document, fiscal year, period and form.

    Each metric uses its most recently filed fact, with ties broken by the highest array index.
    By default, a metric is set to null if one preceding it in `FINANCIAL_METRICS` was filed later,
    since a restatement has superseded it. `independent_fields` keeps these values and counts
    them in `recovered_fields`.
    """
    # Pack filing date (nulls first) and array index into one bigint to keep hash aggregation.
    recency = expr(
        "shiftleft(bigint(unix_date(nvl(filed, DATE'0000-01-01'))), 32) + pos"
    )
    facts = _extract_valid_facts(series).withColumn("recency", recency)
    pivoted_df = facts.groupBy(*_DOCUMENT_KEY, *_PERIOD_KEY).agg(
        F.max("filed").alias("filed_date"),
        *(
            expr(f"max_by(val, recency) FILTER (WHERE field = '{m}') AS {m}")
            for m in FINANCIAL_METRICS
        ),
        *(
            expr(f"max(filed) FILTER (WHERE field = '{m}') AS {m}_filed")
            for m in FINANCIAL_METRICS
        ),
    )
    if independent_fields:
        recovered_count = " + ".join(
            f"int({m} IS NOT NULL AND {_is_superseded(m)})" for m in FINANCIAL_METRICS
        )
        metric_exprs = [*FINANCIAL_METRICS, f"{recovered_count} AS recovered_fields"]
    else:
        metric_exprs = [
            f"IF({_is_superseded(m)}, NULL, {m}) AS {m}" for m in FINANCIAL_METRICS
        ]
    return pivoted_df.selectExpr(
        *_DOCUMENT_KEY, *_PERIOD_KEY, "filed_date", *metric_exprs
    )


def find_restatements(series: DataFrame) -> DataFrame:
    """Find metrics whose value differs from the previous filing for the same date range.

    `series` must be selected using `with_spans`, since a filing reports quarterly, year-to-date
    and prior-year values under one fiscal period. Facts filed on the same date are deduplicated
    by keeping the highest array index. Facts with a null filing date or value are excluded.
    """
    metric_key = ("cik", *_PERIOD_KEY, "field", "period_start", "period_end")
    period_bounds = {
        f"period_{bound}": parse_date(col(f"fact.{bound}"))
        for bound in ("start", "end")
    }
    filing_window = Window.partitionBy(*metric_key).orderBy("filed")
    return (
        _extract_valid_facts(series, **period_bounds)
        .filter("filed IS NOT NULL AND val IS NOT NULL")
        .groupBy(*metric_key, "filed")
        .agg(max_by("val", "pos").alias("val"))
        .select(
            *metric_key,
            lag("filed").over(filing_window).alias("previous_filed"),
            col("filed").alias("restated_filed"),
            lag("val").over(filing_window).alias("previous_value"),
            col("val").alias("restated_value"),
        )
        .filter("previous_value != restated_value")
    )


def join_figures_to_tickers(companies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join company metrics to tickers on CIK. Every share class gets its company's metrics."""
    joined_df = _join_on_cik(
        companies.select("ticker", "cik", "company_name"), metrics, "inner"
    )
    return joined_df.select(
        "ticker", "cik", "company_name", *metrics.drop("cik").columns
    )


def find_tickers_without_figures(companies: DataFrame, series: DataFrame) -> DataFrame:
    """Return the tickers that have no metrics, with a `reason`. Expects one document per CIK."""
    has_facts = exists(
        "facts", lambda fact: _is_valid_fact(fact.fy, fact.fp, fact.form)
    )
    document_status = series.groupBy("cik").agg(
        bool_or("is_readable").alias("is_readable"),
        bool_or(has_facts).alias("has_facts"),
    )
    reason = expr("""CASE WHEN is_readable IS NULL THEN 'no_document'
                WHEN NOT is_readable THEN 'bad_document'
                WHEN has_facts IS NOT TRUE THEN 'no_usable_facts' END AS reason""")
    resolved_df = _join_on_cik(
        companies.select("ticker", "cik"), document_status, "left"
    )
    unresolved_df = companies.filter("cik IS NULL").selectExpr(
        "ticker", "'no_cik' AS reason"
    )
    return (
        resolved_df.select("ticker", reason)
        .filter("reason IS NOT NULL")
        .union(unresolved_df)
    )


def _tag_schema(fact_fields: str) -> str:
    return f"struct<units: map<string, array<struct<{fact_fields}>>>>"


def _parse_all_tags() -> Column:
    return _parse_document(col("body"), f"map<string, {_tag_schema(_FACT_FIELDS)}>")[
        "facts"
    ]["us-gaap"]


def _parse_document(body: Column, taxonomy_schema: str) -> Column:
    document_schema = f"struct<facts: struct<`us-gaap`: {taxonomy_schema}>>"
    return parse_json_object(
        body, document_schema, from_json(_sanitise_document(body), document_schema)
    )


def _sanitise_document(body: Column) -> Column:
    """Remove a document's malformed parts by parsing it level by level (the slow path)."""

    def parse_facts(_: Column, facts_json: Column) -> Column:
        elements = from_json(facts_json, "array<string>")
        fact_schema = f"struct<{_FACT_FIELDS_WITH_SPAN}>"
        return transform(elements, lambda element: from_json(element, fact_schema))

    def parse_units(_: Column, tag_json: Column) -> Column:
        facts_by_unit = transform_values(
            parse_json_members(parse_json_members(tag_json)["units"]), parse_facts
        )
        return create_map(lit("units"), facts_by_unit)

    tags = parse_json_members(
        parse_json_members(parse_json_members(body)["facts"])["us-gaap"]
    )
    taxonomies = create_map(lit("us-gaap"), transform_values(tags, parse_units))
    return to_json(create_map(lit("facts"), taxonomies))


def _preferred_series(metric: str) -> Column:
    branches = []
    for tag in FIGURE_TAGS[metric]:
        units_path = f"content.facts.`us-gaap`.{tag}.units"
        branches += [
            f"WHEN map_contains_key({units_path}, '{unit}') THEN struct("
            f"'{metric}' AS field, '{tag}' AS tag, '{unit}' AS unit, {units_path}['{unit}'] AS facts)"
            for unit in UNITS
        ]
    return expr(f"CASE {' '.join(branches)} END")


def _explode_facts(series: DataFrame, *kept: str, **extra_cols: Column) -> DataFrame:
    return series.select(*kept, posexplode("facts").alias("pos", "fact")).select(
        *kept,
        "pos",
        "fact.fy",
        "fact.fp",
        "fact.form",
        parse_date(col("fact.filed")).alias("filed"),
        finite_or_null(col("fact.val")).alias("val"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def _extract_valid_facts(series: DataFrame, **extra_cols: Column) -> DataFrame:
    return (
        _explode_facts(series, *_DOCUMENT_KEY, "field", **extra_cols)
        .filter(_is_valid_fact(col("fy"), col("fp"), col("form")))
        .withColumnsRenamed(dict(zip(("fy", "fp", "form"), _PERIOD_KEY)))
    )


def _is_valid_fact(year: Column, period: Column, form: Column) -> Column:
    return year.isNotNull() & period.isNotNull() & form.isin(*REPORT_FORMS)


def _is_superseded(metric: str) -> str:
    """Build SQL that checks if a preceding metric was filed later. Null dates count as oldest."""
    filing_dates = ", ".join(
        f"{name}_filed"
        for name in FINANCIAL_METRICS[: FINANCIAL_METRICS.index(metric) + 1]
    )
    return f"{metric}_filed IS DISTINCT FROM array_max(array({filing_dates}))"


def _join_on_cik(tickers: DataFrame, company_df: DataFrame, how: str) -> DataFrame:
    resolved_df = tickers.filter("cik IS NOT NULL")
    return skew_join(resolved_df, company_df, ["cik"], "ticker", _TICKERS_PER_SALT, how)
