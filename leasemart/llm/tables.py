"""Reading the corpus tables, and passing texts to Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The table of documents under ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all others as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def small(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a task holds at a time."""
    for b in batches:
        for i in range(0, b.num_rows, rows):
            yield b.slice(i, rows)


def map_texts(docs: DataFrame, per_text: Callable[[], Callable[[str], tuple]],
              columns: str) -> DataFrame:
    """One output row per document: its doc_id and what a function makes of its text.

    ``per_text`` is called once in each task and returns the function, so models
    and caches are built once there. That function takes a text (a null text is
    passed as the empty one) and returns a tuple with a value for each of
    ``columns``, a schema string. Rows without an id keep their null id.
    """
    schema = f"doc_id long, {columns}"
    n = len(columns.split(","))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = per_text()
        for b in batches:
            rows = [f(t or "") for t in b.column(1).to_pylist()]
            values = zip(*rows) if rows else [()] * n
            arrays = [b.column(0), *(pa.array(list(v), type=t) for v, t in zip(values, types))]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[c.split()[1]] for c in schema.split(", ")[1:]]
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, schema)
