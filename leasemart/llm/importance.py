"""Selecting documents that resemble a target text collection.

Documents are drawn with odds that grow with how much likelier their words and
word pairs are in the target than in the corpus. Features are counted by hashed
buckets, so both collections are described by two short lists of counts.

1. A text's UTF-8 bytes are translated by one table that lower-cases A to Z and
   blanks everything between words, and split into words. The checksum of a run
   of words is extended by the next word without reading the run again.
2. Every task counts the buckets of its texts; the counts are added up.
3. A document's weight is the mean gain of its features, the logarithm of how
   much more frequent their buckets are in the target. Random noise from a hash
   of its id is added, and the highest sums are drawn. This is sampling without
   replacement, with odds in proportion to the exponential of the weights.

A null or empty text has no features and a weight of 0. Documents without an id
share one noise, and ties go to the smaller id, missing ids last, then by a hash
of the text. Rows that repeat are documents of their own. An empty table gives
an empty result; an empty target has no counts, which is well defined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import written
from leasemart.llm.tables import documents
from leasemart.operators.ordering import numbered

BUCKETS = 10_000
LONGEST_RUN = 2  # words in a feature, at most
LEAST_WORDS = 20  # shorter documents are never drawn
PERCENT = 25  # of the documents that are long enough are drawn
SEED = 7

_is_word = bytes(c >= 128 or chr(c).isalnum() for c in range(256))
SEPARATORS_BLANKED = bytes(c if _is_word[c] else 32 for c in range(256)).lower()


def features(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of every run of words, repeats included."""
    words = (text or "").encode(errors="replace").translate(SEPARATORS_BLANKED).split()
    found = sums = list(map(crc32, words))
    for n in range(1, LONGEST_RUN):
        sums = list(map(crc32, words[n:], map(crc32, repeat(b" "), sums)))
        found = found + sums
    return len(words), np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for text in b.column(0):
                counts.update(features(text.as_py())[1].tolist())
        yield pa.RecordBatch.from_pydict(
            {"bucket": pa.array(counts.keys(), pa.int32()), "n": pa.array(counts.values(), pa.int64())})

    total = np.zeros(BUCKETS, object)
    # one row for each bucket at most
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(
            F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float((t + 1) * s_all) / float((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features, weight and a hash of the text, for every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text in b.column(1):
                n_words, found = features(text.as_py())
                rows.append((n_words, len(found), int(gain[found].sum()) // max(1, len(found))))
            values = [pa.array(v, pa.int64()) for v in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([b.column(0), *values, b.column(2)],
                                             names=["doc_id", "n_words", "n_features", "weight", "text_hash"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long, text_hash long")


def importance_sample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every document with its weight, its score and its rank among those drawn.

    ``target`` has a column text. Returns doc_id, n_features, weight, score, rank
    (from 1, null if the document is not drawn) and n_words.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(SEED)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = written(weighted(docs, gains(bucket_counts(docs), bucket_counts(target)))
                     .withColumn("score", F.col("weight") + noise), "scored-documents")
    long_enough = scored.filter(F.col("n_words") >= LEAST_WORDS)
    drawn = long_enough.count() * PERCENT // 100
    ranked = numbered(long_enough, [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("text_hash")], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.filter(F.col("n_words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank", "n_words"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts under ``root``."""
    return importance_sample(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
