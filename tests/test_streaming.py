"""The restartable hourly message-count stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import duck, rows_of_spark, rows_of_sql
from leasemart.sources.tables import SCHEMAS, read_table
from leasemart.streaming import message_counts as mc


def test_counts_match_a_batch_count(spark, data_dir):
    for name in ("sf0.01", "odd"):
        root = os.path.join(data_dir, name)
        got = rows_of_spark(mc.message_counts_stream(
            spark, root, target=tempfile.mkdtemp(prefix="mc-")))
        assert got == rows_of_sql(duck(root), mc.HOURLY_MESSAGE_COUNTS_SQL), name


def test_a_log_stored_as_a_folder_is_counted(spark, data_dir):
    source, root = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="mc-folder-")
    log = read_table(spark, source, "communication_log")
    log.repartition(3).write.parquet(f"{root}/communication_log.parquet")
    got = rows_of_spark(mc.message_counts_stream(spark, root, target=tempfile.mkdtemp(prefix="mc-")))
    assert got == rows_of_sql(duck(source), mc.HOURLY_MESSAGE_COUNTS_SQL)


def _write(spark, rows, folder, name):
    cols = SCHEMAS["communication_log"]
    full = []
    for r in rows:
        d = {f.name: None for f in cols.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in cols.fields))
    # A landing folder only ever sees whole files: write elsewhere, then move
    # the finished file in.
    stage = tempfile.mkdtemp(prefix="mc-stage-")
    spark.createDataFrame(full, cols).coalesce(1).write.mode("overwrite").parquet(stage + "/o")
    part = next(f for f in os.listdir(stage + "/o") if f.endswith(".parquet"))
    os.replace(os.path.join(stage, "o", part), os.path.join(folder, f"{name}.parquet"))


def test_restart_duplicates_and_late_rows(spark):
    # Made-up message rows: one hour gets a copy of a row in a later file, and a
    # row lands days after newer rows were already counted.
    src = tempfile.mkdtemp(prefix="mc-src-")
    out = tempfile.mkdtemp(prefix="mc-out-")
    t = dt.datetime(2024, 3, 1, 10, 15)
    a = {"id": "a", "type": "Sms", "direction": "in", "created_at": t}
    b = {"id": "b", "type": "Sms", "direction": "in", "created_at": t + dt.timedelta(minutes=5)}
    c = {"id": "c", "type": "Call", "direction": "out", "created_at": t + dt.timedelta(days=5)}
    late = {"id": "d", "type": "Sms", "direction": "in", "created_at": t + dt.timedelta(minutes=30)}
    _write(spark, [a, b], src, "f1")
    q = mc.start_counts(spark, src, f"{out}/counts", f"{out}/ck", pattern="*.parquet")
    q.awaitTermination()
    _write(spark, [a, c], src, "f2")
    _write(spark, [late], src, "f3")
    q = mc.start_counts(spark, src, f"{out}/counts", f"{out}/ck", pattern="*.parquet")
    q.awaitTermination()
    got = sorted(rows_of_spark(mc.current_counts(spark, f"{out}/counts")), key=repr)
    h = dt.datetime(2024, 3, 1, 10)
    assert got == sorted([(h, "Sms", "in", 3), (h + dt.timedelta(days=5), "Call", "out", 1)], key=repr)
