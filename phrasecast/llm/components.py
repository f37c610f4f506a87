"""Connected components of an edge list, computed by iterative hooking and pointer jumping."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize, materialize_result


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component.

    ``edge_list`` has two columns of node ids. Root nodes get no row of their own. The edge count
    never grows, path lengths halve in each iteration, and each iteration is materialized to the
    shared scratch folder.
    """
    spark = edge_list.sparkSession
    edges = materialize(
        _orient_edges(edge_list.toDF("a", "b").withColumn("moved", F.lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize_result(spark, partial(_contract_edges, edges))
    return edges.select("node", F.col("parent").alias("root"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger node id to its smaller, dropping duplicates and self-loops."""
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    return edges.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and connect its other parents to its smallest parent."""
    min_parents = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    joined_df = skew_join(edges, min_parents, ["node"], "inner")
    joined_df = skew_join(
        joined_df,
        min_parents.toDF("parent", "grandparent"),
        ["parent"],
        keys_from=edges,
    )
    is_min_parent = F.col("parent") == F.col("lowest")
    return _orient_edges(
        joined_df.select(
            F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest")).alias("a"),
            F.coalesce("grandparent", "parent").alias("b"),
            (~is_min_parent | F.col("grandparent").isNotNull()).alias("moved"),
        )
    )
