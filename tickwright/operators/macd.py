"""MACD and its exponential moving averages (EMAs).

Each EMA depends on its own previous value, which Spark window functions cannot express. Spark
partitions and sorts the rows by ticker and date, then an Arrow UDF evaluates the recurrence in
one pass. Only two columns are sent to Python, and the state between batches is five scalars, so
the full history is never held in memory.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, count
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwright.functions.numbers import finite_or_null

FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
MACD_COLUMNS = ("ema_12", "ema_26", "macd", "signal_line")

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_macd(prices: DataFrame) -> DataFrame:
    """Add `ema_12`, `ema_26`, `macd` and `signal_line` from the full `adjusted_close` history.

    Each EMA is seeded with the ticker's first price and carried forward over missing prices. A
    price `v` after `g` missing ones updates the EMA `y` to `(d*y + a*v) / (d + a)`, where
    `a = 2 / (span + 1)` and `d = (1 - a) ** (g + 1)`.
    """
    close = finite_or_null(col("adjusted_close"))
    cumulative_window = Window.partitionBy("ticker").orderBy("price_date")
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_schema = StructType(
        [StructField(name, DoubleType()) for name in MACD_COLUMNS]
    )
    # The UDF must receive every row in the window's sort order. Marking it nondeterministic
    # prevents Spark from pushing filters or joins below it.
    ema_udf = arrow_udf(_compute_emas, output_schema).asNondeterministic()
    return (
        prices.withColumn("prices_seen", count(close).over(cumulative_window))
        .withColumn("averages", ema_udf(close, "prices_seen"))
        .select(*prices.columns, "averages.*")
    )


def _compute_emas(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Compute a partition's EMAs from its close prices and their running count per ticker.

    The price EMAs are tracked as offsets from the latest price. This keeps MACD exact for a
    constant series and avoids catastrophic cancellation between nearly equal values.
    """
    last_price = last_fast_offset = last_slow_offset = last_signal = 0.0
    last_valid_index = -1
    for closes, running_counts in batches:
        prices, counts = (
            closes.to_numpy(zero_copy_only=False),
            running_counts.to_numpy(),
        )
        has_price = ~np.isnan(prices)
        has_history = counts > has_price
        filled_prices = np.append(last_price, prices[has_price])[np.cumsum(has_price)]
        valid_indices = np.append(last_valid_index, np.flatnonzero(has_price))

        with np.errstate(over="ignore", invalid="ignore"):
            price_change = np.where(
                has_history, np.diff(filled_prices, prepend=last_price), 0.0
            )
            fast_decay = (
                _decay_weights(FAST_SPAN, has_price, np.diff(valid_indices))
                * has_history
            )
            slow_decay = (
                _decay_weights(SLOW_SPAN, has_price, np.diff(valid_indices))
                * has_history
            )
            fast_offset = _solve_linear_recurrence(
                fast_decay, -fast_decay * price_change, last_fast_offset
            )
            slow_offset = _solve_linear_recurrence(
                slow_decay, -slow_decay * price_change, last_slow_offset
            )
            macd = fast_offset - slow_offset
            signal_decay = (1 - _smoothing_factor(SIGNAL_SPAN)) * has_history
            signal = _solve_linear_recurrence(
                signal_decay, (1 - signal_decay) * macd, last_signal
            )
            results = (
                filled_prices + fast_offset,
                filled_prices + slow_offset,
                macd,
                signal,
            )

        last_price = filled_prices[-1]
        last_fast_offset = fast_offset[-1]
        last_slow_offset = slow_offset[-1]
        last_signal = signal[-1]
        last_valid_index = valid_indices[-1] - len(prices)

        columns = [
            pa.array(values + 0.0, mask=(counts == 0) | ~np.isfinite(values))
            for values in results
        ]
        yield pa.StructArray.from_arrays(columns, MACD_COLUMNS)


def _smoothing_factor(span: int) -> float:
    return 2 / (span + 1)


def _decay_weights(
    span: int, has_price: np.ndarray, row_distances: np.ndarray
) -> np.ndarray:
    """Return the weight of the previous EMA for each row, or 1 where the price is missing."""
    decay = (1 - _smoothing_factor(span)) ** row_distances
    weights = np.ones(len(has_price))
    weights[has_price] = decay / (decay + _smoothing_factor(span))
    return weights


def _solve_linear_recurrence(
    decay: np.ndarray, inputs: np.ndarray, initial_value: float
) -> np.ndarray:
    """Solve `y[i] = decay[i] * y[i - 1] + inputs[i]` as a prefix scan in log2(n) vectorised steps.

    A zero in `decay` resets the series, so earlier values, even overflows, don't propagate past it.
    """
    decay = np.append(0.0, decay)
    values = np.append(initial_value, inputs)
    stride = 1
    while decay.any():
        values[stride:] += np.where(
            decay[stride:] > 0, decay[stride:] * values[:-stride], 0.0
        )
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return values[1:]
