"""Hash-based sampling that is deterministic across reruns and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickwright.sources.scratch import materialise


def uniform(*seed_cols: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the given columns' values."""
    return shiftrightunsigned(xxhash64(*seed_cols), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, max_rows: int, stratum: Column | None = None
) -> DataFrame:
    """Sample at most `max_rows` rows with distinct, non-null `id`, balanced across strata.

    The ids are sampled first, so the other columns are shuffled only for the sampled rows. For
    duplicate ids, the first row in sort order is kept.
    """
    return select_rows_by_id(df, sample_ids(df, max_rows, stratum))


def sample_ids(
    df: DataFrame, max_rows: int, stratum: Column | None = None
) -> DataFrame:
    """Return the `id` column of `bounded_sample`, which is small enough to broadcast."""
    if stratum is None:
        ids = materialise(df.select("id").dropna().distinct())
        with_counts = ids.withColumn("count", lit(ids.count()))
    else:
        ids = df.select("id", stratum.alias("stratum")).dropna().distinct()
        with_counts = ids.join(ids.groupBy("stratum").count(), "stratum")
    # `turn` approximates a row's random rank in its stratum, so sorting by it interleaves strata.
    ranked = with_counts.withColumn("turn", uniform("id") * col("count"))
    candidates = ranked.filter(col("turn") < 2 * max_rows)
    return broadcast(candidates.orderBy("turn", "id").limit(max_rows).select("id"))


def select_rows_by_id(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter to the given ids and deduplicate by id, keeping the first row in sort order."""
    first_row = F.min(struct(*df.drop("id").columns)).alias("first")
    return (
        df.join(ids, "id", "left_semi")
        .groupBy("id")
        .agg(first_row)
        .select("id", "first.*")
    )
