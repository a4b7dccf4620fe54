"""Salting and repartitioning utilities for handling data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod

from tickwright.sources.scratch import materialise

# Broadcast up to this many hot keys. Above that, salt the lookup join into `_LANES` buckets.
MAX_BROADCAST_KEYS = 10_000
_LANES = 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key with an explicit partition count, ahead of compute-intensive work.

    Adaptive execution sizes partitions by bytes and would otherwise coalesce them into too few.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)


class SaltingPlan:
    """The number of salt buckets for each key of a table, based on its row count.

    Rows are counted eagerly. Keys with more than `rows_per_salt` rows are hot and get salted.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], rows_per_salt: int):
        self._key = list(key)
        salt_count = expr(f"ceil(count(*) / {rows_per_salt}) AS salts")
        hot_keys = rows.groupBy(*key).agg(salt_count).filter("salts > 1")
        collected_keys = hot_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
        self._found = len(collected_keys)
        if self._found > MAX_BROADCAST_KEYS:
            self._hot_keys = materialise(hot_keys)
        else:
            self._hot_keys = rows.sparkSession.createDataFrame(
                collected_keys, hot_keys.schema
            )

    @property
    def splits_any(self) -> bool:
        return self._found > 0

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with regular keys and those with hot keys."""
        with_counts = self._with_counts(rows)
        is_hot = expr("coalesce(salts, 1) > 1")
        regular_rows = with_counts.filter(~is_hot)
        hot_rows = with_counts.filter(is_hot)
        return regular_rows.select(*rows.columns), hot_rows.select(*rows.columns)

    def assign(self, rows: DataFrame, by: str, name: str = "salt") -> DataFrame:
        """Assign each row a salt by hashing the `by` column, so task retries are deterministic."""
        salt = expr(f"pmod(xxhash64(`{by}`), coalesce(salts, 1))")
        return self._with_counts(rows).withColumn(name, salt).drop("salts")

    def replicate(self, rows: DataFrame, name: str = "salt") -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salt = expr("explode(sequence(0, coalesce(salts, 1) - 1))")
        return self._with_counts(rows).withColumn(name, salt).drop("salts")

    def _with_counts(self, rows: DataFrame) -> DataFrame:
        if not self._found:
            return rows.withColumn("salts", lit(1).cast("bigint"))
        if self._found <= MAX_BROADCAST_KEYS:
            return rows.join(broadcast(self._hot_keys), self._key, "left")
        # This lookup join is itself skewed by the hot keys, so salt it with a fixed bucket count.
        salted_rows = rows.withColumn("lane", pmod(F.hash(*rows.columns), lit(_LANES)))
        replicated_keys = self._hot_keys.withColumn(
            "lane", explode(lit(list(range(_LANES))))
        )
        return salted_rows.join(replicated_keys, [*self._key, "lane"], "left").drop(
            "lane"
        )


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    rows_per_salt: int,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join. `lookup_df` should have few rows per key.

    Adaptive skew handling can't split a join whose other side is an aggregate or window on
    the join key, which is the usual case here. Only hot keys are salted and replicated.
    """
    salting = SaltingPlan(skewed_df, key, rows_per_salt)
    joined = salting.assign(skewed_df, salt_by).join(
        salting.replicate(lookup_df), [*key, "salt"], how
    )
    return joined.drop("salt")
