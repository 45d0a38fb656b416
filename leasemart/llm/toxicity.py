"""Toxicity of documents, scored window by window.

A bidirectional gated recurrent network with attention reads every text in
overlapping windows of words. A text is as toxic as its most toxic window, so
one insult in a long document counts in full.

Labels say only that a document is toxic, not where. Training therefore takes
one window of each toxic document as an example: at first the one with the word
whose parts occur most in toxic documents only, then the one that the network
itself finds most toxic. Clean windows that look most toxic come up most. It runs on a sample of bounded size, MOST_TRAINING_DOCUMENTS for
each label; scoring covers every document.

Null and empty texts have one empty window and get a defined, low score. Rows
that repeat get equal scores. With no labelled example of both kinds, all
scores are 0. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import written
from leasemart.llm.tables import documents
from leasemart.llm.window_network import Trainer, WindowNetwork, cut

MOST_TRAINING_DOCUMENTS = 1500  # of each label
THRESHOLD = 0.7  # from this score on, a document counts as toxic
TEXTS = 200  # scored at once
STEPS, BATCH = 150, 256  # of each of the two rounds of training


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("long").cast("string")) % 3 == 1


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode(errors="replace").lower().split()


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A sample of labelled documents that are not held out: labelled (their id), text and toxic.

    Of rows that share an id, the first text in order counts.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    known = (labels.filter(~held_out(F.col("labelled"))).groupBy("labelled").agg(F.max("toxic").alias("toxic"))
             .join(docs.select("doc_id"), F.col("doc_id") == F.col("labelled"), "left_semi"))
    chosen = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("labelled"), "labelled")
              .limit(MOST_TRAINING_DOCUMENTS) for kind in (0, 1)]
    # at most 2 * MOST_TRAINING_DOCUMENTS short rows, so every task can hold them
    return (docs.join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("labelled"))
            .filter(F.col("text").isNotNull()).groupBy("labelled").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")))


def trained(docs: DataFrame, labels: DataFrame) -> WindowNetwork | None:
    """A network fitted to a sample of labelled documents, in a task of its own.

    The weights are written to the shared folder. Only they reach Spark's driver.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        net = train([text for _, text, _ in rows], np.array([toxic for *_, toxic in rows], np.float32))
        yield pa.RecordBatch.from_pydict({"weights": pa.array([net.saved()] if net else [], pa.binary())})

    sample = training_texts(docs, labels).select("labelled", "text", "toxic").repartition(1)
    weights = written(sample.mapInArrow(fit, "weights binary"), "toxicity-network").first()
    return WindowNetwork.restored(weights.weights) if weights else None


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> WindowNetwork | None:
    """A network fitted to labelled texts; None unless both labels occur."""
    if len(set(toxic.tolist())) < 2:
        return None
    numbers: dict[bytes, int] = {}
    numbered = [np.array([numbers.setdefault(w, len(numbers)) for w in text_words(t)], np.int32) for t in texts]
    index, first = cut(numbered)
    windows_of = np.diff(np.r_[first, len(index)])
    labels = np.repeat(toxic, windows_of)
    net, r = WindowNetwork.new(seed), np.random.default_rng(seed)
    trainer = Trainer(net, list(numbers))
    filled = index[:, 0] >= 0
    clean = np.flatnonzero(filled & (labels == 0))
    # what speaks most for toxicity: at first by single words, then by the network
    found = np.where(index >= 0, trainer.start_from_counts(numbered, toxic)[index], -np.inf).max(axis=1)
    for _ in range(2):
        top = np.repeat(np.maximum.reduceat(found, first), windows_of)
        bad = np.flatnonzero(filled & (labels == 1) & (found == top))
        hard = clean[np.argsort(-found[clean])[:max(BATCH, len(clean) // 50)]]
        for _ in range(STEPS):
            batch = np.r_[r.choice(bad, BATCH // 2), r.choice(clean, BATCH // 4), r.choice(hard, BATCH // 4)]
            trainer.step(index[batch], labels[batch])
        found = trainer.logits(index)
    return net


def toxicity_score(net: WindowNetwork | None, text: Column) -> Column:
    """The score of a text column, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if net is None or not len(texts):
            return pd.Series(np.zeros(len(texts)))
        parts = [net.score([text_words(t) for t in texts[i:i + TEXTS]]) for i in range(0, len(texts), TEXTS)]
        return pd.Series(np.concatenate(parts).astype(float))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) of every document."""
    net = trained(docs, labels)
    return (docs.select(F.col("doc_id").cast("long"), toxicity_score(net, F.col("text")).alias("score"))
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, for leaving out or down-weighting texts."""
    return score_documents(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
