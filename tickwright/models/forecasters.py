"""Fitted models that add a `score` column to rows with twelve non-null features.

The score is the probability of a price increase for direction models, and the predicted return
for return models.
"""

from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from tickwright.models.binned_forest import NODE_DTYPE, BinnedForest
from tickwright.schemas import FEATURES, Table, columns_of_type
from tickwright.session import run_concurrently
from tickwright.sources import files
from tickwright.sources.tables import create_dataframe

_COEFFICIENTS = Table(
    "coefficients",
    key=(),
    types={
        **columns_of_type("array<double>", ("mean", "scale", "weights")),
        "intercept": "double",
        "logistic": "boolean",
        "train_rows": "bigint",
    },
)
_SUBFORESTS_DIR = "groves"
_BIN_EDGES = Table("bin_edges", ("place",), {"place": "int", "edges": "array<double>"})
_TREES = Table(
    "trees",
    key=("place",),
    types={
        "place": "int",
        **columns_of_type("array<int>", ("feature", "cut", "left")),
        "value": "array<double>",
    },
)


def with_feature_vector(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add the `features` vector column required by the MLlib forests.

    Each partition is sorted first, so adjacent rows follow similar paths through the trees,
    which is faster, and a retried task draws the same bootstrap samples.
    """
    sorted_df = df.sortWithinPartitions(*FEATURES, *tie_breakers)
    return sorted_df.withColumn("features", array_to_vector(array(*FEATURES)))


@dataclass(frozen=True)
class LinearForecaster:
    """A linear or logistic model and its scaling parameters, scored as a native column expression."""

    mean: list[float]
    scale: list[float]
    weights: list[float]
    intercept: float
    logistic: bool = False
    train_rows: int | None = None

    @property
    def slopes(self) -> list[float]:
        """The coefficients on the original feature scale."""
        return [weight / scale for weight, scale in zip(self.weights, self.scale)]

    def score(self, df: DataFrame) -> DataFrame:
        terms = [
            f"({name} - double('{mean}')) * double('{slope}')"
            for name, mean, slope in zip(FEATURES, self.mean, self.slopes)
        ]
        linear_sql = " + ".join([f"double('{self.intercept}')", *terms])
        score_sql = f"1 / (1 + exp(-({linear_sql})))" if self.logistic else linear_sql
        return df.withColumn("score", expr(score_sql))

    def save(self, spark: SparkSession, path: str) -> None:
        coefficients_df = create_dataframe(spark, _COEFFICIENTS, [asdict(self)])
        coefficients_df.write.parquet(f"{path}/{_COEFFICIENTS.name}")


@dataclass(frozen=True)
class ForestForecaster:
    """A random forest whose trees are split across several MLlib sub-forests (`groves`)."""

    groves: list[PipelineModel]

    def score(self, df: DataFrame) -> DataFrame:
        tree_counts = [subforest.stages[0].getNumTrees for subforest in self.groves]
        scored_df = with_feature_vector(df).withColumn("score", lit(0.0))
        for subforest, num_trees in zip(self.groves, tree_counts):
            predictions_df = subforest.transform(scored_df)
            is_classifier = "probability" in predictions_df.columns
            prediction = (
                vector_to_array("probability")[1]
                if is_classifier
                else col("prediction")
            )
            weighted_sum = (col("score") + prediction * num_trees).alias("score")
            scored_df = predictions_df.select(*df.columns, "features", weighted_sum)
        return scored_df.select(
            *df.columns, (col("score") / sum(tree_counts)).alias("score")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_jobs = [
            partial(subforest.save, f"{path}/{_SUBFORESTS_DIR}/{index:04d}")
            for index, subforest in enumerate(self.groves)
        ]
        run_concurrently(spark, *save_jobs)


@dataclass(frozen=True)
class BinnedForecaster:
    """A random forest fitted on binned features and stored as node arrays."""

    forest: BinnedForest

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", self.forest.mean_vote())

    def save(self, spark: SparkSession, path: str) -> None:
        edges = [{"edges": edges.tolist()} for edges in self.forest.edges]
        trees = [
            {name: nodes[name].tolist() for name in NODE_DTYPE.names}
            for nodes in self.forest.trees
        ]
        for table, rows in ((_BIN_EDGES, edges), (_TREES, trees)):
            indexed_rows = [{"place": index, **row} for index, row in enumerate(rows)]
            create_dataframe(spark, table, indexed_rows).write.parquet(
                f"{path}/{table.name}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedForecaster":
        edges, trees = (
            sorted(
                spark.read.schema(table.ddl).parquet(f"{path}/{table.name}").collect()
            )
            for table in (_BIN_EDGES, _TREES)
        )
        nodes = [
            np.array(list(zip(*(tree[name] for name in NODE_DTYPE.names))), NODE_DTYPE)
            for tree in trees
        ]
        return cls(BinnedForest(np.array([row.edges for row in edges]), nodes))


Forecaster = LinearForecaster | ForestForecaster | BinnedForecaster


def load_forecaster(spark: SparkSession, path: str) -> Forecaster:
    """Load the model saved at `path`, inferring its type from the directory contents."""
    if files.exists(spark, f"{path}/{_TREES.name}"):
        return BinnedForecaster.load(spark, path)
    subforest_dirs = files.list_names(spark, f"{path}/{_SUBFORESTS_DIR}")
    if subforest_dirs:
        load_jobs = [
            partial(PipelineModel.load, f"{path}/{_SUBFORESTS_DIR}/{name}")
            for name in subforest_dirs
        ]
        return ForestForecaster(run_concurrently(spark, *load_jobs))
    coefficients_df = spark.read.schema(_COEFFICIENTS.ddl).parquet(
        f"{path}/{_COEFFICIENTS.name}"
    )
    return LinearForecaster(**coefficients_df.first().asDict())
