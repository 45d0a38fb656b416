"""Hourly message counts kept current by a restartable stream.

The message log is read as a file stream, in whatever order its files land.
Rows may land up to 30 days after they were created, so the event-time
watermark on ``created_at`` trails the newest row by 30 days: a row older than
that can no longer change a count and its state is dropped, which bounds the
state to about 30 days of windows and ids however long the stream runs.

Repeated rows are exact copies (same id, same ``created_at``), so they are
dropped by a streaming deduplication on (id, created_at) under the same
watermark; each window then counts distinct ids. Rows without an id or a
creation time cannot be placed or deduplicated and are not counted.

Counts leave the stream in update mode: every micro-batch writes the new total
of each window it touched to ``sink/batch_id=N``. The batch folder is written
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it, and the checkpoint records which batches are done, so
a stop and restart neither loses nor double-counts rows. The current result is
the newest total per key across batches (``current_counts``), which is the
same whatever the arrival order or batch sizes were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leasemart.context import DEFAULT_CONTEXT, RunContext, shared_folder, utc_session
from leasemart.sources.tables import SCHEMAS

LATENESS = "30 days"
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")
KEY = ("window_start", "type", "direction")

# What the stream converges to, as one DuckDB batch query over the message log.
HOURLY_MESSAGE_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, type, direction,
       count(DISTINCT id) AS messages
FROM communication_log
WHERE id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
"""


def message_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Stream the message-log Parquet files of ``folder``, which may be a glob,
    whose names match ``pattern``, with the declared schema.

    All files present make one batch. Cut into several, a backlog would move
    the watermark past files that still wait, and their rows would be lost.
    """
    r = spark.readStream.schema(SCHEMAS["communication_log"]).option("pathGlobFilter", pattern)
    return r.parquet(folder)


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Distinct message ids per hour of creation (UTC), type and direction."""
    return (messages
            .select("id", "type", "direction", "created_at")
            .filter(F.col("id").isNotNull() & F.col("created_at").isNotNull())
            .withWatermark("created_at", LATENESS)
            .dropDuplicates(["id", "created_at"])
            .groupBy(F.window("created_at", "1 hour").alias("w"), "type", "direction")
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("w.start").alias("window_start"), "type", "direction", "messages"))


def start_counts(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                 pattern: str = "*.parquet",
                 available_now: bool = True) -> StreamingQuery:
    """Start the counting stream from ``folder`` into ``sink``.

    ``checkpoint`` holds the stream's offsets and state; starting again with
    the same checkpoint and sink resumes where the last run stopped.
    """
    utc_session(spark)
    # the deduplication state holds the ids of up to 30 days of messages;
    # RocksDB keeps it on local disk instead of the executor heap
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    sink = sink.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a batch holds one row per touched (hour, type, direction): at most
        # the 30-day window's hours times the channels, so one file suffices;
        # the shuffle before it leaves the aggregation its own parallelism
        (batch.repartition(1).write.mode("overwrite")
         .parquet(f"{sink}/batch_id={batch_id}"))

    w = (hourly_counts(message_stream(spark, folder, pattern))
         .writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write_batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest total per window, type and direction written to ``sink``."""
    rows = spark.read.parquet(sink)
    newest = Window.partitionBy(*KEY).orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(newest))
            .filter("_rn = 1")
            .select("window_start", "type", "direction", F.col("messages").cast("bigint")))


def message_counts_stream(spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT,
                          target: str | None = None) -> DataFrame:
    """Run the counting stream over the message log of ``root`` until it has
    taken every file present, and return the resulting counts.

    ``target`` holds the sink and checkpoint; by default a fresh folder in the
    cluster's checkpoint folder, so each call counts the table from scratch.
    """
    if target is None:
        target = f"{shared_folder(spark)}/message-counts-{uuid.uuid4().hex[:12]}"
    target = target.rstrip("/")
    # the table is one file or a folder of files; a stream accepts a single file only through a glob
    q = start_counts(spark, f"{root.rstrip('/')}/communication_log.parque[t]", f"{target}/counts",
                     f"{target}/checkpoint", pattern="*")
    q.awaitTermination()
    return current_counts(spark, f"{target}/counts")
