"""Iterative graph algorithms over edge DataFrames.

Each round is a join and a grouped ``min`` (partial aggregation absorbs hub nodes), and the
label table is checkpointed to the shared folder every few rounds so lineage stays short and a
lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import shared_dir

CHECKPOINT_EVERY = 1


def _cut(df: DataFrame, i: int) -> DataFrame:
    if i % CHECKPOINT_EVERY == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) with component = the smallest node id connected to it (undirected).

    Min-label propagation with pointer jumping: each round takes the least label among neighbours,
    then follows the label's own label, which halves the remaining distance on long chains.
    """
    und = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")) \
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))).distinct()
    und = und.persist()
    labels = und.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    labels = _cut(labels, 0)
    for i in count(1):
        nb = und.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "lb"), "b") \
            .groupBy("a").agg(F.min("lb").alias("nl"))
        step = labels.join(nb, labels["node"] == nb["a"], "left") \
            .select("node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jump = step.join(step.select(F.col("node").alias("l2"), F.col("label").alias("ll")),
                         step["label"] == F.col("l2"), "left") \
            .select("node", F.least("label", F.coalesce("ll", "label")).alias("label"))
        jump = _cut(jump, i)
        changed = jump.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jump
        if changed == 0:
            break
    und.unpersist()
    return labels.withColumnRenamed("label", "component")


def bfs_depth(edges: DataFrame, roots: DataFrame, src: str = "src", dst: str = "dst", node: str = "node") -> DataFrame:
    """(node, depth): shortest directed path length from any root; roots have depth 0. Nodes not
    reached are absent. One round per depth level."""
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct().persist()
    visited = roots.select(F.col(node).alias("node")).distinct().withColumn("depth", F.lit(0))
    visited = _cut(visited, 0)
    frontier = visited
    for depth in count(1):
        nxt = frontier.join(e, frontier["node"] == e["s"]).select(F.col("d").alias("node")).distinct() \
            .join(visited, "node", "left_anti").withColumn("depth", F.lit(depth))
        nxt = _cut(nxt, 0)
        if nxt.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(nxt), depth)
        frontier = nxt
    e.unpersist()
    return visited
