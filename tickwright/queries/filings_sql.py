"""DuckDB SQL equivalents of the filing queries, run on views of the input tables."""

from tickwright.operators.facts import FIGURE_TAGS, UNITS
from tickwright.queries.prices_sql import (
    ACCEPTED_FEED,
    STORED_PRICES,
    nullify_non_finite,
)
from tickwright.queries.workspace import RUN_TIME
from tickwright.schemas import FINANCIAL_METRICS, FILING_KEY

KEY = ", ".join(FILING_KEY)
RATIOS = """net_income / nullif(revenue, 0) AS net_margin,
    liabilities / nullif(assets, 0) AS debt_to_assets,
    net_income / nullif(assets, 0) AS return_on_assets,
    stockholders_equity / nullif(assets, 0) AS equity_ratio"""

_FIGURES = ", ".join(FINANCIAL_METRICS)
_DETAIL_COLUMNS = (
    f"company_name, fiscal_year, fiscal_period, form_type, filed_date, {_FIGURES}"
)
_LATEST_FILING_ORDER = (
    "fiscal_year DESC, filed_date DESC NULLS FIRST, fiscal_period DESC, form_type"
)
BODY_AS_JSON_OBJECT = (
    "CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END"
)
_SERIES_PRIORITIES = ", ".join(
    f"({field_index}, '{field}', {tag_rank}, '{tag}', {unit_rank}, '{unit}')"
    for field_index, (field, tags) in enumerate(FIGURE_TAGS.items())
    for tag_rank, tag in enumerate(tags)
    for unit_rank, unit in enumerate(UNITS)
)

_UNIVERSE = "SELECT DISTINCT upper(ticker) AS ticker FROM stocks"
_STORED_FILINGS = f"SELECT * REPLACE ({nullify_non_finite(*FINANCIAL_METRICS)}) FROM company_fundamentals"
_LATEST_DOCUMENTS = """
SELECT * FROM company_facts
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, doc_id DESC) = 1
"""

DIRECTORY_ENTRIES = f"""
SELECT page_no, (place - 1)::INT AS entry_pos, upper(entry->>'ticker') AS ticker,
       printf('%010d', (entry->>'cik_str')::BIGINT) AS cik, entry->>'title' AS company_name
FROM (
    SELECT page_no, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT page_no, json_extract({BODY_AS_JSON_OBJECT}, '$.*') AS entries FROM ticker_directory)
)
WHERE (entry->>'ticker') IS NOT NULL AND (entry->>'cik_str') IS NOT NULL
"""

RESOLVED_COMPANIES = f"""
SELECT ticker, cik, company_name, count(cik) OVER (PARTITION BY ticker) AS match_count
FROM ({_UNIVERSE}) LEFT JOIN ({DIRECTORY_ENTRIES}) USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY page_no, entry_pos) = 1
"""

MERGED_METADATA = f"""
WITH listed AS (
    SELECT * FROM ({DIRECTORY_ENTRIES}) JOIN ({_UNIVERSE}) USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY page_no DESC, entry_pos DESC) = 1
)
SELECT * FROM sec_company_metadata ANTI JOIN listed USING (ticker)
UNION ALL
SELECT ticker, listed.cik, listed.company_name, coalesce(created_at, TIMESTAMP '{RUN_TIME}')
FROM listed LEFT JOIN sec_company_metadata USING (ticker)
"""


def build_series_sql(documents: str) -> str:
    return f"""
    SELECT cik, fetched_at, doc_id, tag,
           unnest(json_keys(units)) AS unit, unnest(json_extract(units, '$.*')) AS facts
    FROM (
        SELECT cik, fetched_at, doc_id, unnest(json_keys(tags)) AS tag,
               unnest(json_extract(tags, '$.*'))->'units' AS units
        FROM (SELECT *, json_extract({BODY_AS_JSON_OBJECT}, '$.facts."us-gaap"') AS tags FROM ({documents}))
    )"""


def _build_preferred_series_sql(documents: str) -> str:
    return f"""
    SELECT * FROM ({build_series_sql(documents)})
    JOIN (VALUES {_SERIES_PRIORITIES}) choices (place, field, tag_rank, tag, unit_rank, unit)
    USING (tag, unit)
    QUALIFY row_number() OVER (PARTITION BY doc_id, field ORDER BY tag_rank, unit_rank) = 1"""


def _parse_date_sql(json_key: str) -> str:
    date_text = f"fact->>'{json_key}'"
    is_iso = f"regexp_full_match({date_text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"if({is_iso}, try_cast({date_text} AS DATE), NULL)"


def build_facts_sql(series: str) -> str:
    return f"""
    SELECT * EXCLUDE (fact),
           if(json_type(fact, 'fy') LIKE '%BIGINT', try_cast(fact->>'fy' AS INT), NULL) AS fy,
           fact->>'fp' AS fp, fact->>'form' AS form,
           {_parse_date_sql("filed")} AS filed,
           {_parse_date_sql("start")} AS period_start, {_parse_date_sql("end")} AS period_end,
           if(json_type(fact, 'val') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(fact->>'val' AS DOUBLE), NULL) AS val
    FROM (
        SELECT * EXCLUDE (facts), unnest(json_extract(facts, '$[*]')) AS fact,
               unnest(range(json_array_length(facts)::BIGINT))::INT AS pos
        FROM ({series})
    )"""


def build_figures_sql(documents: str, value_column: str = "kept") -> str:
    """Build SQL that pivots financial metrics per ticker, document and period.

    With `value_column="kept"`, a metric is null if a preceding metric in `FIGURE_TAGS` was filed
    later. With `"val"`, each metric takes its latest value independently.
    """
    metric_columns = ", ".join(
        f"max({value_column}) FILTER (field = '{name}') AS {name}"
        for name in FINANCIAL_METRICS
    )
    return f"""
    WITH candidates AS (
        SELECT *, coalesce(filed, DATE '-infinity') AS day
        FROM ({build_facts_sql(_build_preferred_series_sql(documents))})
        WHERE fy IS NOT NULL AND fp IS NOT NULL AND form IN ('10-K', '10-Q')
        QUALIFY row_number() OVER (
            PARTITION BY doc_id, fy, fp, form, field ORDER BY filed DESC NULLS LAST, pos DESC) = 1
    )
    SELECT ticker, cik, company_name, fy AS fiscal_year, fp AS fiscal_period, form AS form_type,
           max(filed) AS filed_date, {metric_columns},
           (count(val) - count(kept))::INT AS recovered_fields, fetched_at, doc_id
    FROM (
        SELECT *, if(day = max(day) OVER (PARTITION BY doc_id, fy, fp, form ORDER BY place),
                     val, NULL) AS kept
        FROM candidates
    )
    JOIN ({RESOLVED_COMPANIES}) USING (cik)
    GROUP BY ALL"""


def build_filings_upsert_sql(batch: str) -> str:
    """Build SQL that returns the stored filings as they would be after upserting `batch`."""
    return f"""
    WITH batch AS ({batch})
    SELECT * FROM ({_STORED_FILINGS}) ANTI JOIN batch USING ({KEY})
    UNION ALL
    SELECT ticker, cik, {_DETAIL_COLUMNS}, coalesce(created_at, TIMESTAMP '{RUN_TIME}')
    FROM batch LEFT JOIN (SELECT {KEY}, created_at FROM company_fundamentals) USING ({KEY})"""


def _build_summary_sql(filings: str) -> str:
    return f"""
    SELECT ticker, {_DETAIL_COLUMNS}, {RATIOS} FROM ({filings}) WHERE form_type IN ('10-K', '10-Q')
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {_LATEST_FILING_ORDER}) = 1"""


FLAT_FACTS = f"""
SELECT cik, tag, unit, pos, fy, fp, form, filed, val
FROM ({build_facts_sql(build_series_sql(_LATEST_DOCUMENTS))})
"""

PREFERRED_SERIES = f"""
SELECT cik, field, tag, unit, json_array_length(facts)::BIGINT AS fact_count
FROM ({_build_preferred_series_sql(_LATEST_DOCUMENTS)})
"""

PIVOTED_FIGURES = f"SELECT ticker, cik, {_DETAIL_COLUMNS} FROM ({build_figures_sql(_LATEST_DOCUMENTS)})"

INDEPENDENT_FIGURES = f"""
SELECT ticker, cik, {_DETAIL_COLUMNS}, recovered_fields FROM ({build_figures_sql(_LATEST_DOCUMENTS, "val")})
"""

RESTATED_FIGURES = f"""
WITH reported AS (
    SELECT cik, fy AS fiscal_year, fp AS fiscal_period, form AS form_type, field,
           period_start, period_end, filed, last(val ORDER BY pos) AS val
    FROM ({build_facts_sql(_build_preferred_series_sql(_LATEST_DOCUMENTS))})
    WHERE fy IS NOT NULL AND fp IS NOT NULL AND form IN ('10-K', '10-Q')
          AND filed IS NOT NULL AND isfinite(val)
    GROUP BY ALL
)
SELECT ticker, cik, company_name, fiscal_year, fiscal_period, form_type, field,
       period_start, period_end, lag(filed) OVER figure AS previous_filed, filed AS restated_filed,
       lag(val) OVER figure AS previous_value, val AS restated_value
FROM reported JOIN ({RESOLVED_COMPANIES}) USING (cik)
WINDOW figure AS (
    PARTITION BY ticker, fiscal_year, fiscal_period, form_type, field, period_start, period_end
    ORDER BY filed)
QUALIFY previous_value <> restated_value
"""

MERGED_FILINGS = build_filings_upsert_sql(PIVOTED_FIGURES)
STORED_SUMMARY = _build_summary_sql(_STORED_FILINGS)
MERGED_SUMMARY = _build_summary_sql(MERGED_FILINGS)

SKIPPED_TICKERS = f"""
SELECT ticker, 'prices' AS stage, 'no_prices' AS reason
FROM ({_UNIVERSE}) ANTI JOIN ({ACCEPTED_FEED}) USING (ticker)
UNION ALL
SELECT ticker, 'filings',
       CASE WHEN cik IS NULL THEN 'no_cik' WHEN doc_id IS NULL THEN 'no_document'
            WHEN {BODY_AS_JSON_OBJECT} IS NULL THEN 'bad_document' ELSE 'no_usable_facts' END
FROM ({RESOLVED_COMPANIES}) LEFT JOIN ({_LATEST_DOCUMENTS}) USING (cik)
WHERE ticker NOT IN (SELECT ticker FROM ({PIVOTED_FIGURES}))
"""

FILING_RATIOS = f"SELECT {KEY}, filed_date, {RATIOS} FROM ({_STORED_FILINGS})"

FILINGS_AS_OF = f"""
SELECT p.ticker, price_date, adjusted_close, f.* EXCLUDE (ticker)
FROM ({STORED_PRICES}) p LEFT JOIN ({FILING_RATIOS}) f
ON f.ticker = p.ticker AND filed_date <= price_date AND form_type IN ('10-K', '10-Q')
QUALIFY row_number() OVER (PARTITION BY p.ticker, price_date ORDER BY {_LATEST_FILING_ORDER}) = 1
"""

RECENT_FILINGS = f"""
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY {_LATEST_FILING_ORDER})::INT AS row_no,
       {_DETAIL_COLUMNS}
FROM ({_STORED_FILINGS}) QUALIFY row_no <= 5
"""

FIRST_FILINGS = f"""
SELECT row_number() OVER (ORDER BY ticker, fiscal_year DESC, fiscal_period DESC, form_type)::INT
       AS row_no, ticker, {_DETAIL_COLUMNS}
FROM ({_STORED_FILINGS}) QUALIFY row_no <= 40
"""

ENRICHED_STOCKS = """
SELECT ticker, coalesce(m.company_name, s.company_name) AS company_name, sector, industry
FROM stocks s LEFT JOIN sec_company_metadata m USING (ticker)
"""
