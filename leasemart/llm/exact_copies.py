"""Exact copies of documents, found with counting quotient filters.

Two texts are equal if they are the same after lower-casing A to Z. Each text
gets a 64-bit fingerprint. Every partition builds a counting quotient filter:
a fingerprint's high bits, the quotient, choose a block, and the block keeps
the remaining bits in order, each once, with a count. Filters of all partitions
merge block by block without loss, by merging their sorted remainders and
adding counts. A fingerprint that one partition holds a million times is
still a single entry of its filter, so a large group of copies burdens no task.

A fingerprint counted once belongs to a text without a copy. The documents of
the others are compared by the SHA-256 of all their bytes, so texts that only
share a fingerprint stay apart.

A null text counts as empty, and empty texts are copies of each other. Rows
that repeat a doc_id are counted as rows, and are kept or not together.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import written
from leasemart.llm.tables import documents, map_texts

BLOCK_ENTRIES = 100_000  # fingerprints a block of the merged filter should hold at most


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, the fingerprint and the SHA-256 of every text with A to Z in lower case."""

    def digest(text):
        d = hashlib.sha256(text.encode(errors="replace").lower()).digest()
        return int.from_bytes(d[:8], "big", signed=True), d

    return map_texts(docs, lambda: digest, "fingerprint long, sha256 binary")


def merge_entries(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct remainders with the counts of equal ones added up."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]][:len(remainders)])
    return remainders[first], np.add.reduceat(counts, first) if len(first) else counts


def partition_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """The filter of each partition: a row per block with its remainders and counts."""
    shift = 64 - quotient_bits

    def build(batches):
        entries = np.empty(0, np.uint64), np.empty(0, np.int64)
        for b in batches:
            new = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            entries = merge_entries(np.r_[entries[0], new], np.r_[entries[1], np.ones(len(new), np.int64)])
        values, counts = entries
        blocks = (values >> np.uint64(shift)).astype(np.int64)
        remainders = values & np.uint64((1 << shift) - 1)
        starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]][:len(blocks)])
        ends = np.r_[starts[1:], len(blocks)].astype(int)
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks[starts]), pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
            names=["block", "remainders", "counts"])

    return fingerprints.mapInArrow(build, "block long, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge the partitions' filters; the fingerprints counted more than once, and their counts."""
    shift = 64 - quotient_bits

    def merge(table: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(table["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
        remainders, counts = merge_entries(remainders, counts)
        more = counts > 1
        block = np.uint64(table["block"][0].as_py())
        values = (remainders[more] | (block << np.uint64(shift))).view(np.int64)
        return pa.table({"fingerprint": pa.array(values), "n": pa.array(counts[more])})

    return filters.groupBy("block").applyInArrow(merge, "fingerprint long, n long")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which documents are copies, and which one of each group stays.

    Returns a row per document: doc_id, keep_id (the largest doc_id with an
    equal text), group_size, kept, and text_sha256 (of the lower-cased text).
    """
    digests = written(text_digests(docs), "text-digests")
    blocks = max(64, digests.count() // BLOCK_ENTRIES)
    bits = (blocks - 1).bit_length()
    repeated = repeated_fingerprints(partition_filters(digests.select("fingerprint"), bits), bits)
    groups = (digests.join(repeated, "fingerprint", "left_semi")
              .groupBy("sha256").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n")))
    return digests.join(groups, "sha256", "left").select(
        "doc_id",
        F.coalesce("last_id", "doc_id").alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("last_id", "doc_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies among all documents, for training on every text once."""
    return exact_copies(documents(spark, root))
