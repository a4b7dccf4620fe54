"""Shared deduplication helpers: exact-duplicate grouping and connected components."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tickwright.sources.scratch import broadcast_if_small, materialise


class ExactDuplicates(NamedTuple):
    """Rows grouped by fingerprint. Each group's representative, or original, is its minimum id.

    `members` has `id`, `fingerprint`, `original`, `copies` (the number of ids in the group) and
    `n_rows` (the number of rows with that id). `originals` has the representatives' input columns
    plus `copies`.
    """

    members: DataFrame
    originals: DataFrame


def group_exact_duplicates(df: DataFrame) -> ExactDuplicates:
    """Group rows by `fingerprint`, using partial aggregation to support groups of any size.

    A row with a null fingerprint forms a singleton group and is excluded from `originals`. Rows
    with a null `id` are dropped, and rows that share an id count once, with their minimum
    fingerprint.
    """
    ids = materialise(
        df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("fingerprint").alias("fingerprint"), count("*").alias("n_rows"))
    )
    # With both sides materialised as plain scans, AQE can split the join on a skewed fingerprint.
    duplicate_groups = materialise(
        ids.groupBy("fingerprint")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    members = materialise(
        ids.join(duplicate_groups, "fingerprint", "left").withColumns(
            {
                "original": coalesce("original", "id"),
                "copies": coalesce("copies", lit(1)),
            }
        )
    )
    original_keys = members.filter("id = original").select(
        "id", "fingerprint", "copies"
    )
    originals = df.join(original_keys, ["id", "fingerprint"]).dropDuplicates(
        ["id", "fingerprint"]
    )
    return ExactDuplicates(members, materialise(originals))


def build_clique_links(members: DataFrame, clique_col: str) -> DataFrame:
    """Return `id`, `other` and `links` for groups of originals that are known to form cliques.

    `links` is the sum of the other members' `copies`, and `other` is the clique's minimum id.
    """
    totals = members.groupBy(clique_col).agg(
        F.min("id").alias("other"), F.sum("copies").alias("total")
    )
    joined = members.join(broadcast_if_small(totals), clique_col)
    return joined.select("id", "other", (col("total") - col("copies")).alias("links"))


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the minimum node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Given (`id`, `other`) edges, return each id's `class_id`: the minimum id in its component.

    The minimum id itself has no output row. Each iteration attaches every node to its smallest
    neighbour and moves all edges one level up, halving path lengths. Iterations are materialised
    in the shared scratch directory.
    """
    edges = _canonicalise_links(links.select("id", "other"))
    while True:
        endpoints = edges.union(edges.select("other", lit(None)))
        is_leaf = count("other") == count("*")
        parents = materialise(
            endpoints.groupBy("id")
            .agg(
                F.min("other").alias("parent"),
                (is_leaf & (count("*") == 1)).alias("settled"),
            )
            .filter("parent IS NOT NULL")
        )
        if parents.filter("NOT settled").isEmpty():
            return parents.select("id", col("parent").alias("class_id"))
        neighbour_parents = parents.select(
            col("id").alias("other"), col("parent").alias("above")
        )
        edges = _canonicalise_links(
            edges.join(parents, "id")
            .join(neighbour_parents, "other", "left")
            .selectExpr(
                "if(other = parent, id, parent) AS id",
                "coalesce(above, other) AS other",
            )
        )


def _canonicalise_links(links: DataFrame) -> DataFrame:
    ordered = links.selectExpr("greatest(id, other) AS id", "least(id, other) AS other")
    return materialise(ordered.filter("id > other").distinct())


def assign_duplicate_classes(
    members: DataFrame, components: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add `class_id`, `n_links` and `kept` to each member, based on the results for its original.

    `link_counts` may hold any number of (`id`, `links`) rows per original, which are summed.
    """
    combined = components.unionByName(
        link_counts.select("id", "links"), allowMissingColumns=True
    )
    per_original = materialise(
        combined.groupBy(col("id").alias("original")).agg(
            F.min("class_id").alias("class_id"), F.sum("links").alias("links")
        )
    )
    class_id = coalesce("class_id", "original")
    return members.join(per_original, "original", "left").withColumns(
        {
            "class_id": class_id,
            "n_links": col("copies") - 1 + coalesce("links", lit(0)),
            "kept": col("id") == class_id,
        }
    )
