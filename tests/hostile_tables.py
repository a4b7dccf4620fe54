"""Small adversarial input tables with valid keys and edge-case values in all other columns.

All data is synthetic, including the corrupted text.
"""

import json
import math
import random
from datetime import date
from pathlib import Path

from tests.helpers import random_walk, write_table

TICKERS = [
    "HOT",
    "hot",
    " HOT",
    "AAA",
    "B.B",
    "ωx",
    "ΩX",
    'Q"T,',
    "A/B=C",
    "NULL",
    "😀",
    "Ｚ",
    "",
]
TEXTS = [
    "Plain Inc",
    "plain inc",
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "100%s",
    "株式",
    None,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5]
EDGE_CASE_DATES = [
    date(1500, 3, 1),
    date(1969, 12, 31),
    date(2020, 2, 29),
    date(2999, 12, 31),
]
RAW_DATES = [
    "2021-02-30",
    "2021-6-3",
    "20210603",
    " 2021-06-03",
    "2019-12-31",
    "<html>",
    "",
    None,
]
RAW_NUMBERS = [
    *(
        "N/A",
        "NaN",
        "-inf",
        "Infinity",
        "-",
        ".",
        "",
        None,
        "1,204.50",
        "12d",
        "0x1F",
        "1_0",
        "１２",
    ),
    *(
        " 12.5 ",
        "+7",
        "-0",
        ".5",
        "5.",
        "70.1E0",
        "1.2e3",
        "1e999",
        "1200.0",
        "9" * 19,
        "9" * 22,
    ),
]
END_DATE = date(2021, 6, 15)
