"""Whitening of embeddings: leading components with unit variance, from exact sums.

Entries are put on a grid of 1/64, so all sums over the vectors are whole
numbers and come out the same however Spark deals out the rows. The scatter
matrix is exact, and its leading eigenvalues and eigenvectors are computed from
its exact characteristic polynomial (see ``exact_spectrum``). Repeated vectors
count once in the sums, so a vector with many copies does not bend the axes.

Rows whose vector is missing, or holds a missing, infinite or undefined entry,
or one of 2 ** 50 or more, are left out. So are rows with another number of
entries than most rows have. Rows that repeat are returned as often as they
occur. Directions without variance have no component: with a single distinct
vector, or none, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.llm.exact_spectrum import DIGITS, leading_components

GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
_EXACT = 1 << 53  # whole numbers up to here are exact in doubles


def on_grid(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the vector on the grid in whole numbers, of the rows that can be used."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float(1 << 50), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID) + ORIGIN)
    found = vectors.filter(F.col("embedding").isNotNull()).filter(usable).select("vec_id", x.alias("x"))
    sizes = found.groupBy(F.size("x").alias("size")).count()
    most = sizes.filter("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return found.filter(F.size("x") == (most.size if most else -1))


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, measured from the origin of the grid."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) - ORIGIN


def products(y: np.ndarray) -> np.ndarray:
    """The exact product of ``y`` transposed with ``y``, as Python integers."""
    most = int(abs(y).max(initial=1)) ** 2
    step = _EXACT // most
    if not step:
        return y.astype(object).T @ y.astype(object)
    total = np.zeros((y.shape[1],) * 2, object)
    for i in range(0, len(y), step):
        part = y[i:i + step].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def scatter(distinct: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum, and n times their sum of squares less the square of the sum.

    ``distinct`` has each vector once, in column x. Vectors are measured from the
    origin of the grid, which changes the sum only.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            if b.num_rows:  # a column of ones yields the number and the sums as well
                total = total + products(np.c_[np.ones(b.num_rows, np.int64), _rows(b.column(0))])
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": pa.array(
                [Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))})

    # one row for each pair of dimensions
    sums = distinct.mapInArrow(add, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(
        F.sum("total").alias("total")).collect()
    size = max((r.j for r in sums), default=0) + 1
    whole = np.zeros((size, size), object)
    for r in sums:
        whole[r.i, r.j] = whole[r.j, r.i] = int(r.total)
    n, total = whole[0, 0], whole[0, 1:]
    return n, total, n * whole[1:, 1:] - np.outer(total, total)


def whiten(vectors: DataFrame) -> DataFrame:
    """Every usable row's place on the leading components.

    ``vectors`` has vec_id and embedding. Returns a row for each vector and
    component (from 1, by falling variance): vec_id, component, n (distinct
    vectors), deviation (exact squared distance from the mean, times n squared),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the
    identity at most; it follows from the exact scatter and the weights used).
    """
    x = on_grid(vectors)
    n, total, matrix = scatter(x.select("x").distinct())
    roots, found = leading_components(matrix, COMPONENTS) if n > 1 else ([], np.zeros((0, 0), object))
    with localcontext(prec=DIGITS):
        trace = Decimal(sum(matrix.diagonal().tolist()))
        explained = [float(r / trace) for r in roots]
        weights = np.array([[float(v * n / r.sqrt()) for v in row] for r, row in zip(roots, found)])
        exact = np.vectorize(Decimal, otypes=[object])(weights) if roots else found
        after = exact @ np.vectorize(Decimal, otypes=[object])(matrix) @ exact.T / Decimal(n) ** 2 if roots else exact
        error = max((abs(float(after[i, j] - (i == j))) for i in range(len(after)) for j in range(len(after))), default=0.0)
    mean = np.array([float(Decimal(t) / n) if n else 0.0 for t in total])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            y = _rows(b.column(1)) if b.num_rows else np.zeros((0, len(mean)), np.int64)
            largest = int(abs(y).max(initial=0)) * n + max((abs(t) for t in total), default=0)
            kind = np.int64 if largest ** 2 * max(1, len(mean)) < 1 << 63 else object
            away = ((n * y.astype(kind) - total.astype(kind)) ** 2).sum(axis=1)
            values = ((y - mean) @ weights.T).ravel()
            offsets = np.arange(len(y) + 1, dtype=np.int32) * len(weights)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([Decimal(int(a)) for a in away], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["vec_id", "deviation", "whitened"])

    if not roots:
        x = x.limit(0)
        weights = np.zeros((1, len(mean)))
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return (x.select(F.col("vec_id").cast("long"), "x")
            .mapInArrow(place, "vec_id long, deviation decimal(38,0), whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings under ``root``, whitened."""
    return (whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
            .withColumn("deviation", F.col("deviation").cast("long")))
