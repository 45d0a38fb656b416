"""Fingerprints of documents from closed syncmers.

A k-letter stretch of a text is a closed syncmer if its smallest s-letter part,
by hash, lies at its start or its end. Whether a stretch is chosen depends on
its own letters only, so two texts choose the same stretches wherever they
agree. These anchors keep their place, which shows whether shared passages
stand in the same order.

A fingerprint holds every anchor and its first place. It grows with the text, so
a passage that two texts share leaves common anchors in both, however long they
are. Equal texts have equal fingerprints. Two fingerprints are as alike as the
share of the anchors of both that they have in common at the most frequent shift
between the texts.

A null text counts as empty. Texts without an anchor, being shorter than k
letters, have one made of all their letters, so empty texts are alike and
differ from all others. Documents without an id come before all others, and
those that share an id follow each other by a hash of their text. A text never
needs more than one row in memory, besides the one before it. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.llm.tables import documents

K, S = 24, 8  # letters of an anchor and of its inner parts
SHIFT_TOLERANCE = 64  # letters by which a common shift may vary
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _stretches(h: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all stretches of ``length``, a power of two times the one ``h`` is for."""
    done = 1
    while done < length:
        h = _mixed(h[:-done] + h[done:] * _MIX)
        done *= 2
    return h


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and 32-bit hashes of the closed syncmers of a text, in order of place."""
    letters = np.frombuffer(text.encode("utf-32-le", errors="surrogatepass"), np.uint32).astype(np.uint64)
    if len(letters) < K:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    parts = _stretches(_mixed(letters + np.uint64(1)), S)
    window = K - S + 1
    least, width = parts, 1  # smallest part of each window, by doubling
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = np.flatnonzero((parts[:len(least)] == least) | (parts[window - 1:] == least))
    # three parts that do not overlap make up the whole stretch
    whole = _mixed(parts[places] + parts[places + S] * _MIX) + parts[places + 2 * S]
    return places, (_mixed(whole) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str, found: tuple[np.ndarray, np.ndarray] | None = None) -> dict[int, int]:
    """Hash and place of a text's anchors. ``found``: its syncmers, if known."""
    places, hashes = syncmers(text) if found is None else found
    if not len(places):
        digest = hashlib.sha256(text.encode(errors="surrogatepass")).digest()
        return {int.from_bytes(digest[:4], "big"): 0}
    kept, first = np.unique(hashes, return_index=True)
    return dict(zip(kept.tolist(), places[first].tolist()))


def as_text(anchors: dict[int, int]) -> str:
    """A fingerprint as text: hash@place of each anchor, by hash."""
    return " ".join([f"{h:08x}@{p}" for h, p in anchors.items()])


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """Share of the anchors of both that stand in both at the most frequent shift."""
    shifts = [b[h] - a[h] for h in a.keys() & b.keys()]
    if not shifts:
        return 0.0
    common = Counter(s // SHIFT_TOLERANCE for s in shifts)
    agreeing = max(n + common.get(s + 1, 0) for s, n in common.items())
    return agreeing / (len(a) + len(b) - len(shifts))


def _slice_of(bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most the column place, by halving."""
    if not bounds:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    array = F.array(*map(F.lit, bounds))
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.try_element_at(array, at + step) <= F.col("place")), at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in ascending doc_id, dealt so that each task also has the one after its last.

    Cuts at quantiles of doc_id part the table into as many slices as there
    are shuffle partitions. The first document of every slice is sent to the
    slice before it too, marked with ``extra``; the first of all follows the
    last. Texts are shuffled once, and only the cuts reach Spark's driver.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("place"),
                       F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    at = [i / slices for i in range(1, slices)] or [0.5]
    cuts = docs.select(F.percentile_approx("place", at, 100 * slices)).first()[0] or []
    dealt = docs.withColumn("slice", _slice_of(sorted(set(cuts))))
    firsts = sorted(dealt.groupBy("slice").agg(F.min("place")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    own = F.struct("slice", F.lit(False).alias("extra"))
    if before:
        lookup = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        previous = F.try_element_at(lookup, "place")
        places = F.when(previous.isNotNull(), F.array(own, F.struct(previous.alias("slice"), F.lit(True).alias("extra")))
                        ).otherwise(F.array(own))
    else:
        places = F.array(own)
    return (dealt.withColumn("to", F.explode(places))
            .select(F.col("to.slice").alias("slice"), F.col("to.extra").alias("extra"), "doc_id", "text", "place")
            .repartitionById(slices, "slice")
            .sortWithinPartitions("slice", "extra", "place", F.xxhash64("text"), "text"))


def edited(text: str, after: str) -> tuple[str, int]:
    """``text`` with its last quarter replaced by the start of ``after``, and the letters kept."""
    quarter = len(text) // 4
    kept = len(text) - quarter
    return text[:kept] + after[:quarter], kept


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document whose next one follows in its slice."""
    last = None
    for batch in batches:
        rows = []
        for extra, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            found = syncmers(text)
            own = fingerprint(text, found)
            if last is not None:
                before_id, before, before_found, before_own = last
                new, kept = edited(before, text)
                # anchors inside the letters kept are the same; only those after them are sought anew
                start = max(0, kept - K + 1)
                inside = before_found[0] < start
                tail = syncmers(new[start:])
                changed = fingerprint(new, (np.r_[before_found[0][inside], tail[0] + start],
                                            np.r_[before_found[1][inside], tail[1]]))
                rows.append((before_id, len(before), hashlib.sha256(new.encode(errors="replace")).hexdigest(),
                             as_text(before_own), as_text(changed), likeness(before_own, changed),
                             likeness(before_own, own)))
            last = None if extra else (doc_id, text, found, own)
        yield pa.RecordBatch.from_pylist([dict(zip(_RESULT.names, r)) for r in rows], schema=_RESULT)


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit, and how far they tell documents apart.

    Every document is compared with a copy whose last quarter is replaced by
    the start of the next document, and with the next document itself, in
    ascending doc_id; after the last comes the first. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    return with_next(docs).mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
                                                " edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, with a measure of how well they hold."""
    return compare_fingerprints(documents(spark, root))
