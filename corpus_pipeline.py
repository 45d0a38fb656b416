"""A corpus made ready for training: cleaned, without copies, mixed and encoded.

Each stage takes the documents that the one before it kept. A stage that
filters returns the documents it keeps with all their columns; the last one
returns the tokens. Every stage's result is written to the shared folder
before the next one reads it, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import written
from leasemart.llm import exact_copies, mixture, near_copies, piece_codec, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the threshold of toxicity."""
    net = toxicity.trained(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity_score(net, F.col("text")) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts.

    A document is known by its id and its text, so different texts stay even
    if they have the same id or none.
    """
    dropped = (exact_copies.exact_copies(docs).filter("NOT kept")
               .select(F.col("doc_id").alias("copy"), F.col("text_sha256").alias("copied")).distinct())
    packed = docs.select(F.struct("*").alias("doc"), "doc_id",
                         F.sha2(tables.ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("digest"))
    return (packed.join(dropped, F.col("doc_id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("copied")),
                        "left_anti").dropDuplicates(["doc_id", "digest"]).select("doc.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows are numbered and compared by number, as ids may be missing or repeat.
    """
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                   "numbered-documents")
    groups = near_copies.near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    members = written(rows.select("row", "doc.doc_id").join(groups, "row"), "near-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = members.groupBy("group").agg(first).select(F.col("first.row").alias("row"))
    dropped = members.join(kept, "row", "left_anti").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Each is drawn by a hash of its id, source and text, so those without an id
    are not all taken or left together.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "source", "text").alias("key"))
    copies = (mixture.mix(keyed.select(F.col("key").alias("doc_id"), "doc.source", "doc.text")).filter("copies > 0")
              .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("key"), F.sequence(F.lit(1), "copies").alias("copies")))
    return keyed.join(copies, "key").select("doc", F.explode("copies")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in the mix, and digests for checking them."""
    return piece_codec.encoded_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix of sources", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
