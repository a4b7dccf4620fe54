from pathlib import Path

from tests.helpers import RUN_AT, assert_same_rows, make_price_df, random_walk
from tickwright.plans.indicators import build_indicators, compute_indicators
from tickwright.schemas import PRICE_KEY, TECHNICAL_FEATURES, TICKER_PRICES, Table
from tickwright.sources.exports import read_csv


def test_export_is_compressed_and_preserves_precision(spark, store):
    store.replace(TICKER_PRICES, make_price_df(spark, A=random_walk(1, 300)))
    build_indicators(store, RUN_AT)
    export_dir = store.export_path(TECHNICAL_FEATURES.name)
    expected_df = compute_indicators(store)
    assert (
        sum(file.stat().st_size for file in Path(export_dir).glob("part-*")) < 300 * 150
    )
    round_trip_df = read_csv(
        spark, export_dir, Table("export", PRICE_KEY, dict(expected_df.dtypes))
    )
    assert_same_rows(round_trip_df, expected_df, tolerance=0)
