"""Arithmetic and number parsing that represent all missing values as null.

None of these expressions raises under ANSI mode.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    ceil,
    coalesce,
    expr,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    size,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A\d{1,18}\z"
_BIGINT_DIGITS = 19


def finite_or_null(value: Column) -> Column:
    """Return the value, or null for NaN and infinities. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {
            name: expr(f"IF(abs(`{name}`) < double('inf'), `{name}`, NULL)")
            for name in double_columns
        }
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null if the result is undefined or infinite."""
    return finite_or_null(try_divide(numerator, denominator))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for a zero denominator, as is usual for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def has_variation(value: Column | str) -> Column:
    """Return an aggregate expression that checks for more than one distinct value.

    Merging partial variances introduces floating-point error, so `variance > 0` is unreliable.
    """
    return F.min(value) < F.max(value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces, or return null.

    The pattern rejects strings that a plain cast would accept, such as `12d` or `0x1p3`.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_bigint(text: Column) -> Column:
    """Parse decimal notation (`1200`, `1200.0`, `1.2E3`) as an exact bigint, or return null."""
    significant_digits = btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
    magnitude = F.abs(text.try_cast("double"))
    fits_decimal = (length(significant_digits) <= _BIGINT_DIGITS) & magnitude.between(
        1, 1e19
    )
    decimal_value = text.try_cast(f"decimal(38, {_BIGINT_DIGITS})")
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(significant_digits == "", 0)
        .when(fits_decimal & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


def sorted_quantile(sorted_values: Column, probability: float) -> Column:
    """Return the quantile of an ascending, non-empty array, interpolated at rank p(n - 1)."""
    rank = (size(sorted_values) - 1) * probability
    lower = get(sorted_values, floor(rank).cast("int"))
    upper = get(sorted_values, ceil(rank).cast("int"))
    return lower + (upper - lower) * (rank - floor(rank))
