from pathlib import Path

from tests import helpers
from tests.helpers import RUN_AT, assert_same_rows, random_walk
from tickwright.plans.indicators import build_indicators
from tickwright.schemas import TECHNICAL_FEATURES, TICKER_PRICES


def total_part_file_bytes(directory: str) -> int:
    return sum(file.stat().st_size for file in Path(directory).glob("part-*"))


def test_exported_averages_with_repeating_decimals_compress_well(spark, store):
    rounded_closes = [round(close, 2) for close in random_walk(1, 600)]
    store.replace(TICKER_PRICES, helpers.make_price_df(spark, A=rounded_closes))
    build_indicators(store, RUN_AT)
    assert total_part_file_bytes(store.export_path(TECHNICAL_FEATURES.name)) < 600 * 112
