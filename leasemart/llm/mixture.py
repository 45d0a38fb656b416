"""Mixing sources to target weights by Pareto order sampling.

A source's target says how many words its documents should give together. Long
documents hold more connected text, so they are wanted more often than short
ones: the copies wanted of a document grow with its length by LENGTH_POWER, up
to the most that a document may give, and add up to the target. The whole part
of that number is certain. For the rest each document has its own inclusion
odds, and random odds drawn from its id. Documents are ranked by random odds
divided by inclusion odds and taken in this order until the source reaches its
target. The result is a sample of fixed size, in words, with unequal
probabilities.

The place where a source's sample ends is found in two steps, so no task ranks
a whole source: sizes are added up in narrow ranges of the rank, and only the
range in which the target falls is put in order. The outcome is one short row
per source. Each document is then taken or not by its own rank alone.

All of this is DataFrame operations. Null texts have size 0 and are taken as
their rank says, without effect. Documents without a source form one source,
ordered last. Rows that repeat a doc_id have the same rank and are taken
together. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasemart.context import written
from leasemart.llm.tables import documents

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in order of their names, repeating
TOTAL_SHARE = 1.5  # words of the mix for each word of the corpus
MOST_COPIES = 2  # no source and no document gives more than this times its size
LENGTH_POWER = 0.25  # documents 16 times as long are wanted twice as often
RANGES = 1 << 14  # parts of the rank in which sizes are added up


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float,
                   most_copies: float) -> DataFrame:
    """Target words per source: shares by weight, none above ``most_copies`` times its size.

    ``sizes`` has source and source_size. What a source cannot take is shared
    by weight among the others until none is above. In order of size per
    weight the sources that are filled up come first, so one pass finds the
    level of words per weight that all others get. The work is one row per
    source.
    """
    level_order = Window.orderBy(F.col("room") / F.col("weight"), "place")
    rest = level_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = level_order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("room", F.col("source_size") * float(most_copies))
        .withColumn("total", F.sum("source_size").over(everything) * min(total_share, most_copies))
        # the level if this source and all after it share what those before leave
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
                    / F.sum("weight").over(rest))
        # it rises while sources are filled up and falls after the first that is not
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least("room", F.col("level") * F.col("weight")).alias("target"))
    )


def _length_class(size: Column) -> Column:
    """Documents of one class are at most twice as long as each other."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def wanted_copies(words: DataFrame, most_copies: float) -> DataFrame:
    """Copies wanted of each document, by source and class of length.

    ``words`` has of, length, words and the source's target. As among sources, what
    long documents cannot give falls to shorter ones: classes are filled up from
    the longest on, so one pass over a few rows for each source finds the level
    of the others.
    """
    order = Window.partitionBy("of").orderBy(F.desc("length"))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    wish = F.pow(F.lit(2.0), F.col("length") * LENGTH_POWER)
    left = F.col("target") - F.coalesce(F.sum(F.col("words") * float(most_copies)).over(before), F.lit(0.0))
    level = F.try_divide(left, F.sum(F.col("words") * F.col("wish")).over(rest))  # NULL if only empty texts are left
    return (words.withColumn("wish", wish).withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy("of")))
            .select("of", "length", F.coalesce(F.least(F.lit(float(most_copies)), F.col("level") * F.col("wish")),
                                               F.lit(0.0)).alias("copies")))


def _rank(copies: Column, seed: int) -> Column:
    """Random odds over inclusion odds, brought to the range from 0 to 1."""
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    inclusion = copies - F.floor(copies)
    q = random / (1 - random) * (1 - inclusion) / F.greatest(inclusion, F.lit(1e-9))
    return q / (1 + q)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
        most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each document is taken into the mix.

    Returns doc_id, size (words), source_size, target (words, of its source),
    taken (words, repeats counted) and copies.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = written(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                words.cast("long").alias("size")), "document-sizes")
    sized = sized.withColumn("length", _length_class(F.col("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total_share, most_copies).withColumnRenamed("source", "of")
    words = (sized.groupBy("source", "length").agg(F.sum("size").alias("words"))
             .join(targets, F.col("source").eqNullSafe(F.col("of"))))
    copies = wanted_copies(words, most_copies).withColumnsRenamed({"of": "among", "length": "long"})
    certain = F.sum(F.col("words") * F.floor("copies")).over(Window.partitionBy("of"))
    # a few rows for each source
    targets = written(words.join(copies, F.col("of").eqNullSafe(F.col("among")) & (F.col("length") == F.col("long")))
                      .select("of", "long", "source_size", "target", "copies", (F.col("target") - certain).alias("wanted")),
                      "wanted-copies")
    ranked = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")) & (F.col("length") == F.col("long")))
              .withColumn("rank", _rank(F.col("copies"), seed))
              .withColumn("range", F.floor(F.col("rank") * RANGES)))

    # the range of the rank where the words wanted besides the whole copies are reached
    upto = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    open_ = ranked.filter(F.col("copies") < most_copies)  # the others have given all they may
    filled = (open_.groupBy("of", "range").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
              .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
              .filter((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("words") >= F.col("wanted")))
              .select(F.col("of").alias("ending"), F.col("range").alias("last_range"), "before"))
    # in that range, a document is taken if at least half of it fits
    within = (Window.partitionBy("of").orderBy("rank", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    ends = (open_.join(filled, F.col("of").eqNullSafe(F.col("ending")) & (F.col("range") == F.col("last_range")))
            .withColumn("taken_before", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .groupBy("of").agg(F.min(F.when(F.col("taken_before") + F.col("size") / 2 > F.col("wanted"),
                                            F.struct("rank", "doc_id"))).alias("first_out"),
                               F.min("last_range").alias("last_range"))
            .withColumnRenamed("of", "ended"))
    ends = written(ends, "source-ends")

    out = ranked.join(ends, F.col("of").eqNullSafe(F.col("ended")), "left")
    fits = F.coalesce(F.struct("rank", "doc_id") < F.col("first_out"),  # null: the whole last range fits
                      F.col("range") <= F.col("last_range"),
                      F.lit(False))
    copies = F.floor("copies") + (fits & (F.col("copies") < most_copies)).cast("int")
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                      copies.cast("int").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents, for a training run that weighs its sources."""
    return mix(documents(spark, root))
