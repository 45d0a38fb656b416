"""Pointer chains and connected components of tables of links.

Pointer chains are followed to their ends with pointer doubling.

Each row points to at most one other row (a merge, a parent). Walking a chain
one hop per join would need as many joins as the longest chain. Pointer
doubling joins the jump table with itself: after round k every unfinished
row jumps 2^k hops at once, so a chain of length L finishes in about
log2(L) + 1 rounds. Each round is one equi-join keyed on the jump target;
adaptive execution splits a target that many rows point to. The jump table
is written to the checkpoint folder every round, so the plan stays small and
a lost executor replays one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemart.context import cut_lineage, written


def chain_ends(nodes: DataFrame, node: str, pointer: str, max_rounds: int = 64) -> DataFrame:
    """For every node, the end of its pointer chain and the number of hops.

    A chain ends at a node whose pointer is NULL, or at a pointer to an id
    that is not a node (that id is the end and counts as a hop). Returns
    ``node``, ``end`` and ``hops`` (0 for a node with no pointer). Chains must
    not form cycles.
    """
    jumps = nodes.select(
        F.col(node).alias("x"),
        F.coalesce(F.col(pointer), F.col(node)).alias("t"),
        F.when(F.col(pointer).isNull(), 0).otherwise(1).alias("d"),
        F.col(pointer).isNull().alias("done"),
    )
    jumps = cut_lineage(jumps)
    for _ in range(max_rounds):
        if jumps.filter(~F.col("done")).isEmpty():
            break
        a = jumps.alias("a")
        b = jumps.alias("b")
        nxt = a.join(b, (F.col("a.t") == F.col("b.x")) & ~F.col("a.done"), "left").select(
            F.col("a.x").alias("x"),
            F.when(F.col("a.done") | F.col("b.x").isNull(), F.col("a.t"))
            .otherwise(F.col("b.t")).alias("t"),
            F.when(F.col("a.done") | F.col("b.x").isNull(), F.col("a.d"))
            .otherwise(F.col("a.d") + F.col("b.d")).alias("d"),
            (F.col("a.done") | F.col("b.x").isNull() | F.col("b.done")).alias("done"),
        )
        jumps = cut_lineage(nxt)
    else:
        raise RuntimeError("pointer chains did not end; the input may hold a cycle")
    return jumps.select(F.col("x").alias(node), F.col("t").alias("end"),
                        F.col("d").cast("int").alias("hops"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 31))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node and component.

    ``links`` has the columns a and b. Every round first hooks each node's
    larger neighbours, then its smaller ones, to the smallest node next to it,
    until each node hangs on its component's smallest. The number of rounds
    grows with the logarithm of the longest path. Smallest neighbours are
    found by aggregation and joined back, so no node's neighbours ever gather
    in one place. Each round's links are written to the shared folder.
    """
    links = written(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .filter("high > low").distinct(), "links")
    state = _digest(links)
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("next")))
        least = both.groupBy("node").agg(F.least(F.min("next"), "node").alias("least"))
        larger = (both.filter("next > node").join(least, "node")
                  .select(F.col("next").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        joined = larger.join(least, "high")
        smaller = (joined.select(F.greatest("low", "least").alias("high"), "least")
                   .union(joined.select("high", "least"))
                   .withColumnRenamed("least", "low").filter("high > low").distinct())
        links = written(smaller, "links")
        before, state = state, _digest(links)
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", F.col("low").alias("component")).distinct())
