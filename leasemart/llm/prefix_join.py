"""A similarity join of texts by grouped prefixes.

A text is the set of its runs of five words, and two texts are linked if four
fifths of all their runs are common to both. If the runs of all texts are put
in one order, linked texts have a common run among the first fifth of their own.

1. Equal texts are one text from here on.
2. Runs are ordered by hash at first. Linked texts then share not only one run
   of their first fifth, but a tenth of all runs within their first three
   tenths. Only texts with that many runs that occur elsewhere go on.
3. Their runs are counted and put in order of rarity, which keeps common
   passages out of the first fifth.
4. Texts of equal size with the same prefix that are linked with the first of
   them form a group, listed once for each run of its prefix. The place of a run
   bounds how much may follow it in common, and so how large a partner may be.
   Groups without a partner of such a size leave the list.
5. Each list compares its groups with its most central one, then those still
   apart from the list's largest part with a few more, and so on; only what is
   apart after that is compared with all others. Large sets of near copies are
   thus joined by a few comparisons for each.
6. A group is compared by its first member. Groups that are still apart after
   that are expanded to compare the others.

All comparisons count the common runs of both whole sets. Nothing is left out
at any size, and no list is ever held by one task.

Null and empty texts have no runs and are linked with nothing; a text with fewer
than five words has one run, all of them. Rows count by their texts, not by
their ids: rows without an id take part and get the smallest id of their class,
or none if it has none, and rows that share an id but not a text stay apart. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasemart.context import written
from leasemart.llm.near_copies import run_hashes, words_of
from leasemart.llm.tables import ascii_lower, documents
from leasemart.operators.graph import components

PERCENT = 80  # of all runs of two linked texts are common to both
HUBS = (4, 32)  # central entries of a list that others are compared with, round by round, before all are
SHARED = 10  # percent of a text's runs that the first filter wants to find elsewhere


def runs_of(text: str | None) -> np.ndarray:
    """The distinct runs of a text as 64-bit hashes in rising order."""
    words = words_of(text or "")
    return np.unique(run_hashes(words).view(np.int64)) if words else np.zeros(0, np.int64)


def prefix_length(size: int) -> int:
    """How many first runs hold SHARED percent of those in common with any linked text."""
    return size - -(-size * PERCENT // 100) + 1 + size * SHARED // 100


def _runs(texts: DataFrame, first_only: bool) -> DataFrame:
    """The columns of ``texts`` but for the last, text; its number of runs, size; and the runs or their prefix."""
    kept = texts.columns[:-1]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [runs_of(t.as_py()) for t in b.column(len(kept))]
            sizes = pa.array(map(len, found), pa.int64())
            if first_only:
                found = [r[:prefix_length(len(r))] for r in found]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], sizes, runs], names=[*kept, "size", "runs"])

    columns = ", ".join(f"{c} {t}" for c, t in texts.dtypes[:-1])
    return texts.mapInArrow(split, f"{columns}, size bigint, runs array<bigint>")


def _may_link(a: str, b: str) -> Column:
    """Whether the sizes and places of two entries of a list allow a link."""
    return F.expr(f"{a}.size <= {b}.largest AND {b}.size <= {a}.largest")


def _centrality(entry: str) -> Column:
    """Orders the entries of a list: the fewer of a text's runs are rarer than the list's, the higher.

    Near copies differ by rare runs. The text with the fewest is closest to what
    they were copied from, so it is linked with more of them than any other.
    """
    return F.struct(F.expr(f"({entry}.largest + {entry}.size) / {entry}.size"), -F.col(f"{entry}.node"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of nodes a and b with the column linked, found by counting the common runs of both sets."""
    side = {x: sets.select(F.col("node").alias(x), F.col("runs").alias(f"runs_{x}")) for x in "ab"}
    common, both = F.size(F.array_intersect("runs_a", "runs_b")), F.size("runs_a") + F.size("runs_b")
    return pairs.join(side["b"], "b").join(side["a"], "a").select(
        *pairs.columns, (100 * common >= PERCENT * (both - common)).alias("linked"))


def _part_of(node: str, links: DataFrame, name: str) -> Callable[[DataFrame], DataFrame]:
    """Adds the column ``name``, the component of the column ``node``, to a table."""
    parts = components(links).select(F.col("node").alias("linked_node"), F.col("component").alias(name))
    return lambda rows: rows.join(parts, F.col(node) == F.col("linked_node"), "left").withColumn(
        name, F.coalesce(name, node)).drop("linked_node")


def _candidates(described: DataFrame) -> DataFrame:
    """Digests of the texts that share enough runs of their prefix, in order of hashes, with other rows."""
    listed = described.select("row", F.explode("runs").alias("run"))
    again = listed.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1").select("run")
    shared = listed.join(again, "run").groupBy("row").agg(F.count("*").alias("n"))
    # a linked text may be smaller, and share SHARED percent of its own runs only
    return (described.select("row", "digest", "size").join(shared, "row")
            .filter(F.col("n") > F.floor(F.col("size") * (SHARED * PERCENT) / 10_000)).select("digest").distinct())


def _prefixes(sets: DataFrame) -> DataFrame:
    """For each text the first runs in order of rarity, without those of no other text: node, size, runs.

    Each run comes with ``largest``, the size of the largest text that could be
    linked with this one if both have no earlier run in common.
    """
    listed = sets.select("node", "size", F.explode("runs").alias("run"))
    counts = listed.groupBy("run").agg(F.count("*").alias("texts")).filter("texts > 1")
    text = Window.partitionBy("node")
    # runs that no other text has come first, and are not listed
    after = F.count("*").over(text) - F.row_number().over(text.orderBy("texts", "run")) + 1
    reach = F.floor(F.col("after") * (100 + PERCENT) / PERCENT) - F.col("size")
    return (listed.join(counts, "run").withColumn("after", after)
            .filter(F.col("after") >= F.ceil(F.col("size") * PERCENT / 100)).withColumn("largest", reach)
            .groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("run", "largest"))).alias("runs")))


def _compared(listed: DataFrame, sets: DataFrame) -> DataFrame:
    """Comparisons within lists, until every link is found or joins what is joined already.

    ``listed`` has a row for each list and node: list and entry, which holds
    node, size and largest. Returns nodes a and b, and linked.
    """
    least = listed.groupBy("list").agg(F.min("entry.size").alias("least"), F.count("*").alias("n")).filter("n > 1")
    listed = written(listed.join(least, "list").filter("entry.largest >= least").select("list", "entry"), "lists")

    def pairs(rows: DataFrame) -> DataFrame:
        a, b = F.col("a.node"), F.col("b.node")
        return rows.filter(_may_link("a", "b")).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()

    hubs = listed.groupBy("list").agg(F.max_by("entry", _centrality("entry")).alias("a"))
    found = written(_linked(pairs(listed.withColumnRenamed("entry", "b").join(hubs, "list").filter("a.node != b.node")),
                            sets), "compared")
    for hubs in (*HUBS, None):
        placed = written(_part_of("entry.node", found.filter("linked"), "part")(listed), "placed-groups")
        parts = placed.groupBy("list", "part").agg(F.count("*").alias("n"))
        main = (parts.groupBy("list").agg(F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"))
                .filter("parts > 1").select("list", F.col("top.part").alias("main")))
        mixed = placed.join(main, "list")
        others = mixed.filter("part != main").select("list", F.col("entry").alias("a"), F.col("part").alias("part_a"))
        met = mixed.withColumnRenamed("entry", "b")
        if hubs is not None:
            met = (met.groupBy("list", F.pmod(F.xxhash64("b.node"), F.lit(hubs)).alias("share"))
                   .agg(F.max_by(F.struct("b", "part"), _centrality("b")).alias("hub")).select("list", "hub.*"))
        rest = pairs(others.join(met, "list").filter("part_a != part"))
        rest = rest.join(found.select("a", "b"), ["a", "b"], "left_anti")
        found = found.union(written(_linked(rest, sets), "compared"))
    return found


def _expanded(compared: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of members of groups that are still apart after their first members were compared.

    ``members`` has a row for each member but the first: group (the node of the first) and node.
    """
    large = members.select("group").distinct()
    apart = compared.filter("NOT linked").select("a", "b")
    # one of both must have more members than the first
    apart = apart.join(large.select(F.col("group").alias("a")), "a", "left_semi").union(
        apart.join(large.select(F.col("group").alias("b")), "b", "left_semi").select("a", "b")).distinct()
    apart = written(_part_of("a", compared.filter("linked"), "part_a")(
        _part_of("b", compared.filter("linked"), "part_b")(apart)).filter("part_a != part_b").select("a", "b"), "groups-apart")
    first = apart.select(F.explode(F.array("a", "b")).alias("group")).distinct().withColumn("node", F.col("group"))
    a, b = (members.union(first).select(F.col("group").alias(x), F.col("node").alias(f"node_{x}")) for x in "ab")
    return (apart.join(a, "a").join(b, "b").filter("node_a != a OR node_b != b")
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))


def similar_texts(docs: DataFrame) -> DataFrame:
    """The class of linked documents that each one belongs to.

    Returns doc_id, n_shingles (the number of its runs) and component_id (the
    smallest doc_id that it reaches by links, itself included).
    """
    digest = F.unhex(F.substring(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256), 1, 32))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"), "text")
    described = written(_runs(keyed, True).withColumn("row", F.monotonically_increasing_id()), "first-runs")
    texts = written(described.groupBy("digest").agg(F.min("doc_id").alias("least"), F.max("size").alias("size"))
                    .withColumn("node", F.monotonically_increasing_id()), "distinct-texts")

    wanted = written(texts.join(_candidates(described), "digest").select("node", F.col("digest").alias("same"), "least"),
                     "candidates")
    one = (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("least"))
    sets = written(_runs(keyed.join(wanted, one).dropDuplicates(["node"]).select("node", "text"), False), "sets-of-runs")

    prefixes = written(_prefixes(sets), "prefixes")
    first = prefixes.groupBy("size", "runs").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1")
    alike = prefixes.join(first, ["size", "runs"]).filter("node != a").select("a", F.col("node").alias("b"))
    alike = written(_linked(alike, sets).filter("linked").select("a", "b"), "members")
    groups = prefixes.join(alike.select(F.col("b").alias("node")), "node", "left_anti")
    listed = groups.select("node", "size", F.inline("runs")).select(
        F.col("run").alias("list"), F.struct("node", "size", "largest").alias("entry"))
    compared = written(_compared(listed, sets), "compared")
    members = alike.select(F.col("a").alias("group"), F.col("b").alias("node"))
    more = written(_linked(_expanded(compared, members), sets).filter("linked"), "compared")
    parts = components(alike.union(compared.filter("linked").select("a", "b")).union(more.select("a", "b")))

    classes = texts.join(parts.withColumnRenamed("node", "other"), F.col("node") == F.col("other"), "left").select(
        "digest", "least", F.coalesce("component", "node").alias("component"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return described.join(classes.join(least, "component").select("digest", "component_id"), "digest").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of similar documents under ``root``."""
    return similar_texts(documents(spark, root))
