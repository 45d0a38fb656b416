"""Run context shared by every reporting job.

A job never reads the clock: the run instant (``as_of``) and the tenant's
fallback time zone are passed in, so a rerun over the same tables gives the
same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunContext:
    """Parameters of one tenant run.

    as_of: the run instant (timezone-aware or naive UTC).
    tenant_zone: IANA zone used where a property has no zone of its own.
    admin_email: the account that sees everything and owns nothing, if there is one.
    """

    as_of: dt.datetime
    tenant_zone: str = "America/Chicago"
    admin_email: str | None = None

    @property
    def as_of_utc(self) -> dt.datetime:
        a = self.as_of
        if a.tzinfo is not None:
            a = a.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return a

    def as_of_col(self) -> Column:
        """The run instant as a timestamp literal (session zone must be UTC)."""
        return F.lit(self.as_of_utc.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and turn on adaptive execution.

    Source times are instants; all wall-clock conversions name their zone
    explicitly, so the session zone only has to be fixed, and UTC keeps
    date truncation of instants in UTC.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Folder that Spark's driver and every executor can read and write.

    It is the session's ``spark.checkpoint.dir``. A session without one, such
    as a local test session, gets a folder inside its warehouse, which is
    shared as well.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder, and read from there.

    Use it for rows that several later steps read: they are computed once, and
    a lost executor costs a reread, not a replay. Every call writes a folder of
    its own, which stays until the cluster clears its checkpoint folder. The
    shuffle files behind it are dropped at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    dropped = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(dropped)
    spark.conf.set(dropped, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(dropped, before)
    return spark.read.schema(df.schema).parquet(path)


# The example run used by the command line, tests and examples: a fixed instant,
# so reruns over the same tables give the same rows.
DEFAULT_CONTEXT = RunContext(as_of=dt.datetime(2024, 12, 1, 12, 0, 0), tenant_zone="America/Chicago",
                             admin_email="admin@staff.example.org")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs call this every round so the plan does not grow with the
    number of rounds, and a lost executor never forces a replay of earlier
    rounds.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)
