import re

from tests.helpers import (
    RUN_AT,
    CREATED_AT,
    assert_same_rows,
    date_at,
    make_df,
    get_physical_plan,
    make_price_df,
    random_walk,
    collect_sorted_tuples,
)
from tickwright.plans.indicators import compute_indicators, update_indicators
from tickwright.schemas import FEATURES, PRICE_KEY, TECHNICAL_FEATURES, TICKER_PRICES
from tickwright.sources import store as store_module


def test_incremental_update_avoids_indicator_shuffle_and_preserves_unaffected_rows(
    spark, store, monkeypatch
):
    closes = random_walk(1, 50)
    store.replace(TICKER_PRICES, make_price_df(spark, A=closes[:45], B=closes))
    update_indicators(store, None, CREATED_AT)
    orphan_df = make_df(
        spark,
        TECHNICAL_FEATURES,
        {"ticker": "A", "price_date": date_at(60), "macd": 1.5},
    )
    store.upsert(TECHNICAL_FEATURES, orphan_df, CREATED_AT)
    store.upsert(
        TICKER_PRICES,
        make_price_df(spark, A=[*closes[:35], None, *closes[36:]]),
        RUN_AT,
    )
    plans = []

    def write_parquet_spy(
        df, *args, original_write=store_module.write_parquet, **kwargs
    ):
        plans.append(get_physical_plan(df))
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(store_module, "write_parquet", write_parquet_spy)
    changes_df = spark.createDataFrame(
        [("A", date_at(35))], "ticker string, recompute_from date"
    )
    update_indicators(store, changes_df, RUN_AT)
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    assert exchange_inputs and not any("macd" in columns for columns in exchange_inputs)

    stored_df = store.read(TECHNICAL_FEATURES)
    rebuilt_df = compute_indicators(store).select(*PRICE_KEY, *FEATURES)
    assert_same_rows(
        stored_df.drop("created_at"), rebuilt_df.union(orphan_df.drop("created_at"))
    )
    new_keys = collect_sorted_tuples(
        stored_df.filter(stored_df.created_at != CREATED_AT), *PRICE_KEY
    )
    assert sorted(new_keys) == [("A", date_at(n)) for n in range(45, 50)]
