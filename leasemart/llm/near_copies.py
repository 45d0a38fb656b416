"""Near copies of documents by SetSketch registers, confirmed on whole texts.

A document is the set of its runs of five words. Its sketch has a register for
each of many hash functions. Every element draws an exponential number from
each, and the register keeps the smallest, truncated to a grid whose points
are spaced exponentially. Sketches of parts merge by taking the larger
register. Similar sets agree in many registers.

1. Documents with the same words are one text; only one of each goes on.
2. Registers are banded. Texts that agree in all registers of a band are
   candidates, and a text with a similarity of 0.75 misses every band with a
   probability of about 5 in a million.
3. In each band, every text is compared with the one with the smallest id. A
   large group of near copies thus needs one comparison for each member and not
   one for each pair.
4. Where a band still holds texts of several components, more links may join
   them. Texts that share a long common passage but are not near copies would
   make a great many pairs here. Of two texts at the limit, however, each has
   one of the other's runs among its rarest quarter. Texts that hang together by
   such runs form a cluster, and a cluster's components are compared block by
   block. A task counts all common runs of two blocks at once and returns only
   the links that join components, so no link is lost and no pairs are listed.
5. Before the texts of step 3 are read, the joint likelihood of both sketches
   drops pairs whose similarity cannot reach the limit. Every link is confirmed
   on the full sets of runs.

A null or empty text has no runs and is linked with nothing; a text of fewer
than five words has one run, the whole text. Rows without an id are linked
with nothing. Rows that repeat a doc_id count as one document. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasemart.context import written
from leasemart.llm.tables import documents, map_texts
from leasemart.operators.graph import components

RUN = 5  # words in an element of a document's set
PERCENT = 75  # documents this similar, or more, are linked
BANDS, ROWS = 32, 4  # a sketch has a register for each row of each band
BASE = 1.001  # ratio of the grid's neighbouring points
UNLIKELY = 15.0  # log likelihood ratio from which a similarity is ruled out
GROUP = 256  # comparisons with one text that a task makes in a row
BLOCK = 128  # texts of a block; a task compares two blocks at a time

_REGISTERS = BANDS * ROWS
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 32, _REGISTERS, np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, _REGISTERS, np.uint32)


def words_of(text: str) -> list[bytes]:
    """The words of a text, A to Z in lower case; only ASCII white space parts them."""
    return text.encode(errors="replace").lower().split()


def word_runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """The distinct runs of five words; all words as one run if there are fewer."""
    if len(words) < RUN:
        return {tuple(words)} if words else set()
    return set(zip(*(islice(words, k, None) for k in range(RUN))))


def run_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of the runs of a text that has words, in order and with repeats."""
    numbers = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(max(1, len(words) - RUN + 1), np.uint64)
    for k in range(min(RUN, len(words))):
        runs = (runs ^ numbers[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return runs


def sketch(elements: np.ndarray) -> np.ndarray:
    """The registers of a set of 32-bit hashes."""
    least, drawn = np.full(_REGISTERS, 0xFFFFFFFF, np.uint32), np.empty((128, _REGISTERS), np.uint32)
    for i in range(0, len(elements), 128):
        part = elements[i:i + 128, None]
        rows = drawn[:len(part)]
        np.multiply(part, _FACTORS, out=rows)
        np.add(rows, _OFFSETS, out=rows)
        np.minimum(least, rows.min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(32768 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(">u2")


def _describe(text: str) -> tuple:
    words = words_of(text)
    if not words:
        return 0, None, None
    hashes = run_hashes(words).astype(np.uint32)
    return (len(word_runs(words)), hashlib.sha256(b" ".join(words)).digest()[:16],
            sketch(hashes).tobytes())


def reachable(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether sketches allow a similarity of at least the limit, by their joint likelihood.

    ``a`` and ``b`` hold a sketch in each row. For a given similarity, sizes fix
    the chance that one register is above the other or that both are equal.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.linspace(0, 1, 101)[None, :]
    similarity = np.minimum(grid, most)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(share - (1 - share) * similarity), chance((1 - share) - share * similarity)
    tiny = 1e-12
    likelihood = (above * np.log(up + tiny) + below * np.log(down + tiny)
                  + (a.shape[1] - above - below) * np.log(np.maximum(1 - up - down, tiny)))
    allowed = np.where(grid >= PERCENT / 100, likelihood, -np.inf).max(axis=1)
    return allowed >= likelihood.max(axis=1) - UNLIKELY


def _likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) that sizes and sketches do not rule out."""

    def keep(batches):
        for t in batches:
            a, b = (np.frombuffer(b"".join(t.column(i).to_pylist()), ">u2").reshape(-1, _REGISTERS) for i in (2, 3))
            sizes = [t.column(i).to_numpy().astype(float) for i in (4, 5)]
            yield t.select([0, 1]).filter(pa.array(reachable(a, b, *sizes)))

    side = {x: texts.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                            F.col("sketch").alias(f"sketch_{x}")) for x in "ab"}
    return (pairs.join(side["b"], "b").join(side["a"], "a")
            .filter(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
            .select("a", "b", "sketch_a", "sketch_b", "n_a", "n_b").mapInArrow(keep, "a long, b long"))


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose texts, by id in ``docs``, are as similar as the limit or more.

    Each text b is sent to text a. The comparisons with one a are dealt out in
    groups, each with its own copy of a, so a text with many near copies
    occupies many tasks. A task holds the runs of two texts at a time.
    """

    def compare(batches):
        own, runs = None, set()
        for t in batches:
            links = []
            for a, part, b, text in zip(*(c.to_pylist() for c in t.columns)):
                if b is None:
                    own, runs = (a, part), word_runs(words_of(text or ""))
                elif own == (a, part):
                    other = word_runs(words_of(text or ""))
                    same = len(runs & other)
                    if 100 * same >= PERCENT * (len(runs) + len(other) - same):
                        links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])

    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    dealt = pairs.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
    needed = dealt.select(F.col("b").alias("id"), "a", "part", "b").union(
        dealt.select("a", "part").distinct().select(F.col("a").alias("id"), "a", "part", F.lit(None).cast("long")))
    return (needed.join(docs, "id").select("a", "part", "b", "text")
            .repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
            .mapInArrow(compare, "a long, b long"))


def _rare_runs(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """The rarest runs of each placed text: run, id, own.

    Rarity counts the placed texts only. A text with n runs keeps those that
    another one of at least the limit's similarity cannot all lack.
    """

    def split(batches):
        for t in batches:
            for doc_id, own, text in zip(*(c.to_pylist() for c in t.columns)):
                runs = np.unique(run_hashes(words_of(text))).view(np.int64)
                same = [pa.array(np.full(len(runs), v, np.int64)) for v in (doc_id, own, len(runs))]
                yield pa.RecordBatch.from_arrays([pa.array(runs), *same], names=["run", "id", "own", "n"])

    runs = placed.join(docs, "id").select("id", "own", "text").mapInArrow(split, "run long, id long, own long, n long")
    shared = runs.join(runs.groupBy("run").agg(F.count("*").alias("texts")).filter("texts > 1"), "run")
    text = Window.partitionBy("id")
    place = F.row_number().over(text.orderBy("texts", "run")) + F.col("n") - F.count("*").over(text)
    return (shared.withColumn("place", place)
            .filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1).select("run", "id", "own"))


def _clusters(rare: DataFrame) -> DataFrame:
    """Texts of different components that hang together by rare runs: id, own, cluster."""
    mixed = (rare.groupBy("run").agg(F.min("id").alias("first"), F.min("own").alias("least"), F.max("own").alias("most"))
             .filter("least < most").select("run", "first"))
    stars = written(rare.join(mixed, "run").select("id", "own", "first").distinct(), "rare-links")
    clusters = components(stars.select(F.col("id").alias("a"), F.col("first").alias("b")))
    return stars.select("id", "own").distinct().join(clusters, F.col("id") == F.col("node")).select(
        "id", "own", F.col("component").alias("cluster"))


def block_links(texts: list[tuple[int, int, bool, str]]) -> list[tuple[int, int]]:
    """Links that join components among texts given as (id, component, side, text).

    Texts of side True are compared with those of side False. Of the links
    between two components, one is returned.
    """
    sides = [[t for t in texts if t[2] == side] for side in (True, False)]
    runs = [[np.unique(run_hashes(words_of(t[3]))) for t in side] for side in sides]
    if not all(runs):
        return []
    common = np.intersect1d(*(np.unique(np.concatenate(r)) for r in runs))
    has = []
    for side in runs:
        m = np.zeros((len(side), len(common)), np.float32)
        for row, r in zip(m, side):
            row[np.searchsorted(common, np.intersect1d(r, common, assume_unique=True))] = 1
        has.append(m)
    same = has[0] @ has[1].T
    sizes = [np.array([len(r) for r in side]) for side in runs]
    linked = 100 * same >= PERCENT * (sizes[0][:, None] + sizes[1][None, :] - same)
    joins = {}
    for i, j in zip(*np.nonzero(linked)):
        a, b = sides[0][i], sides[1][j]
        if a[1] != b[1]:
            joins.setdefault((min(a[1], b[1]), max(a[1], b[1])), (a[0], b[0]))
    return list(joins.values())


def _joining_links(clusters: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between different components of a cluster.

    The texts outside a cluster's largest component, in blocks, meet all of its
    texts, in blocks.
    """

    def compare(batches):
        key, texts = None, []
        for t in batches:
            links = []
            for k, *text in zip(zip(*(t.column(i).to_pylist() for i in range(3))),
                                *(t.column(i).to_pylist() for i in range(3, 7))):
                if k != key:
                    links += block_links(texts)
                    key, texts = k, []
                texts.append(tuple(text))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])
        links = block_links(texts)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                         names=["a", "b"])

    sizes = clusters.groupBy("cluster", "own").agg(F.count("*").alias("size"))
    main = sizes.groupBy("cluster").agg(
        F.max(F.struct("size", "own")).alias("top"), F.sum("size").alias("all")).select(
        "cluster", F.col("top.own").alias("main"), F.ceil(F.col("all") / BLOCK).alias("blocks"),
        F.ceil((F.col("all") - F.col("top.size")) / BLOCK).alias("other_blocks")).filter("other_blocks > 0")
    dealt = clusters.join(main, "cluster")

    def side(rows: DataFrame, other: bool) -> DataFrame:
        own, opposite = ("other_blocks", "blocks") if other else ("blocks", "other_blocks")
        return (rows.withColumn("block", F.pmod(F.xxhash64("id"), own))
                .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col(opposite) - 1)))
                .select("id", "own", "cluster", F.lit(other).alias("other"),
                        F.col("block" if other else "meets").alias("x"),
                        F.col("meets" if other else "block").alias("y")))

    return (side(dealt.filter("own != main"), True).union(side(dealt, False)).join(docs, "id")
            .select("cluster", "x", "y", "id", "own", "other", "text")
            .repartition("cluster", "x", "y").sortWithinPartitions("cluster", "x", "y")
            .mapInArrow(compare, "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """The component of near copies that each document belongs to.

    Returns doc_id, n_shingles (size of its set), component_id (the smallest
    doc_id it can reach by links) and kept (whether it is that document).
    """
    described = written(map_texts(docs, lambda: _describe, "n_shingles long, words binary, sketch binary"),
                        "sketches")
    filled = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = filled.groupBy("words").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    texts = written(filled.select("doc_id", "n_shingles", "sketch").join(first.select("doc_id"), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]), "distinct-texts")

    width = 2 * ROWS
    bands = texts.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("sketch", k * width + 1, F.lit(width))))).alias("band"))
    groups = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = written(bands.join(groups, "band").select("band", "a", F.col("doc_id").alias("b")), "bands")
    docs = written(docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
                   .join(members.select(F.col("b").alias("id")).distinct(), "id", "left_semi")
                   .dropDuplicates(["id"]), "candidate-texts")
    links = written(_linked(_likely(members.filter("a != b").select("a", "b").distinct(), texts), docs), "near-links")
    parts = components(links).withColumnRenamed("component", "own")

    placed = (members.join(parts, F.col("b") == F.col("node"), "left")
              .select("band", F.col("b").alias("id"), F.coalesce("own", "b").alias("own")))
    mixed = placed.groupBy("band").agg(F.min("own").alias("least"), F.max("own").alias("most")).filter("least < most")
    apart = placed.join(mixed, "band", "left_semi").select("id", "own").distinct()
    rare = written(_rare_runs(apart, docs), "rare-runs")
    more = written(_joining_links(_clusters(rare), docs), "near-links")
    parts = components(links.union(more))

    copies = (first.join(parts, F.col("doc_id") == F.col("node"), "left").filter("n > 1 OR node IS NOT NULL")
              .select("words", F.coalesce("component", "doc_id").alias("component")))
    found = described.join(copies, "words", "left").select(
        "doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("component")).alias("component"))
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                        F.col("doc_id").eqNullSafe(F.coalesce("component", "doc_id")).alias("kept"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents, for keeping one of each group."""
    return near_copies(documents(spark, root))
