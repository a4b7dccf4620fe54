"""Mix sources to target weights by upsampling and downsampling, using only Spark built-ins.

`compute_source_sizes` measures the sources, `with_sampling_rates` converts their weights into
sampling rates, and `resample_documents` samples the documents at those rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tickwright.llm.batches import WORD_PATTERN
from tickwright.llm.sampling import uniform
from tickwright.operators.ordering import with_rank
from tickwright.sources.scratch import broadcast_if_small, materialise


def word_count(text_col: Column | str) -> Column:
    """Count the words in the full text, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def compute_source_sizes(
    documents_df: DataFrame, size_col: Column | str, source_col: str = "source"
) -> DataFrame:
    """Return `source_size` per `source`, summed before the shuffle. Null counts as its own source."""
    total_size = coalesce(F.sum(size_col), lit(0))
    return documents_df.groupBy(col(source_col).alias("source")).agg(
        total_size.alias("source_size")
    )


def with_round_robin_weights(
    sources_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    ranked_df = with_rank(materialise(sources_df), [], [asc_nulls_last("source")])
    weight_idx = ((col("row_no") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", lit([float(w) for w in weights])[weight_idx]
    ).drop("row_no")


def with_sampling_rates(
    sources_df: DataFrame, budget_share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add `target` and `rate` to a DataFrame with `source`, `source_size` and `weight` columns.

    A budget of `budget_share` times the total size is allocated by weight. Each target is capped at
    `max_rate` times its source's size, and the excess is redistributed until none exceeds its cap.
    The rate is target divided by size. Both are 0 if a source is empty or has no positive weight.
    """
    sources_df = materialise(sources_df)
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    max_target = col("source_size") * float(max_rate)
    budget = F.sum("source_size") * float(budget_share)

    # Water-filling: `level` is the target per unit weight. Each pass caps more sources or is the last.
    level = 0.0
    while True:
        is_capped = max_target <= weight * level
        capped_total = F.sum(when(is_capped, col("source_size")).otherwise(0)) * float(
            max_rate
        )
        next_level = sources_df.agg(
            try_divide(budget - capped_total, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level

    target = least(max_target, weight * level)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources_df.withColumns(
        {"target": target, "rate": least(rate, lit(float(max_rate)))}
    )


def resample_documents(
    documents_df: DataFrame,
    rates_df: DataFrame,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    The random draw is a hash of `seed` and `key_col`, so reruns are deterministic. Rows with the
    same key, including null, share a draw but are still emitted separately. Sources missing from
    `rates_df` are dropped. The result has the columns of `documents_df`, regardless of their names,
    and the text is never inspected.
    """
    rates_df = broadcast_if_small(
        rates_df.select("source", "rate"), octet_length("source")
    )
    draws_df = documents_df.select(
        struct("*").alias("document"),
        col(source_col).alias("drawn_from"),
        uniform(lit(seed), key_col).alias("draw"),
    )
    base_copies = floor("rate")
    num_copies = base_copies + (col("draw") < col("rate") - base_copies).cast("int")
    return (
        draws_df.join(rates_df, col("drawn_from").eqNullSafe(col("source")))
        .select("document", explode(array_repeat(lit(True), num_copies.cast("int"))))
        .select("document.*")
    )
