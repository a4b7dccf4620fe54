"""Identifier normalisation and string formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    greatest,
    length,
    lit,
    lpad,
    upper,
    when,
)

UP = "UP"
DOWN = "DOWN"

_CIK_WIDTH = 10


def normalise_ticker(ticker: Column) -> Column:
    """Uppercase a ticker. Whitespace is preserved, so padded tickers remain distinct."""
    return upper(ticker)


def normalise_cik(cik: Column) -> Column:
    """Zero-pad an SEC Central Index Key (CIK) to ten digits without truncating longer values."""
    return lpad(cik, greatest(length(cik), lit(_CIK_WIDTH)), "0")


def direction_label(is_up: Column) -> Column:
    """Map true to UP and false to DOWN, preserving nulls."""
    return when(is_up, UP).when(~is_up, DOWN)


def format_decimal(value: Column | str) -> Column:
    """Format a double to eight decimals without exponent or trailing zeros, preserving nulls."""
    return call_function("format_number", F.round(value, 8), lit("0.########"))
