"""Store setup and run timestamps shared by the built-in queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from tickwright.sources.scratch import new_scratch_path
from tickwright.sources.store import Store

# Fixed so that query results are reproducible. The jobs themselves accept any run time.
RUN_TIME = datetime(2021, 7, 1, 18)
EARLIER_RUN_TIME = datetime(2021, 6, 16, 18)


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the tables in `data_dir`, without copying them."""
    return Store(spark, new_scratch_path(spark, "store"), seed=data_dir)
