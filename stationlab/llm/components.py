"""Connected components of a graph held in a DataFrame, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.common import checkpointed


def contracted(edges: DataFrame) -> DataFrame:
    """One pass over ``edges`` (columns ``a``, ``b``): the same nodes stay connected, by links to smaller nodes nearby.

    Each half of the pass is one shuffle by node. There are never more links than before.
    """
    around = Window.partitionBy("v").orderBy("u")
    both = edges.where("a <> b").selectExpr("stack(2, a, b, b, a) as (v, u)")
    # Larger neighbours of a node move to the smallest node around it.
    large = both.withColumn("least", F.least("v", F.first("u").over(around))).where("u > v").select(F.col("u").alias("v"), F.col("least").alias("u"))
    # Then each node and its smaller neighbours move to the smallest of them.
    near = large.withColumn("least", F.first("u").over(around)).withColumn("nth", F.row_number().over(around))
    moved = near.select(F.when(F.col("nth") == 1, F.col("v")).otherwise(F.col("u")).alias("a"), F.col("least").alias("b"))
    return checkpointed(moved.where("a <> b"))


def labels(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node that has a smaller one, as ``node`` and ``component``.

    Nodes with one label are connected. Connected nodes may have several labels until contraction has come to its end.
    """
    return edges.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it is linked with.

    Returns ``node`` and ``component``, one row per node that has an edge to another node. Each pass hangs
    neighbours on the smallest node nearby; the passes needed grow with the logarithm of the longest chain. Every
    pass is checkpointed; nothing is gathered on the driver.
    """
    before = None
    while True:
        edges = contracted(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select("b", F.col("b").alias("component")).distinct()
            return edges.union(roots).toDF("node", "component")
        before = state
