"""Writers for lasting tables: a partitioned upsert and a build-then-swap publish.

Both write only under folders or catalog names the caller passes, and both
build the new data completely before anything a reader sees changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from leasemart.context import cut_lineage


class DuplicateKeyError(ValueError):
    """A batch to merge holds the same key on more than one row."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise DuplicateKeyError when a key occurs twice in ``df``.

    A grouped count with map-side combine; only a yes/no reaches the driver.
    """
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"batch repeats a key on {list(keys)}")


def _has_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` already holds Parquet data (a missing or empty folder does not)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return False
        raise


def merge_partitions(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                     partition_col: str) -> None:
    """Upsert ``batch`` into the Parquet table at ``path``, partitioned by ``partition_col``.

    Rows of the table whose key is in the batch are replaced, other rows stay,
    new keys are added, nothing is deleted. Only the partitions the batch
    touches are read and rewritten (dynamic partition overwrite), so the cost
    is one day, not the whole history. A batch with a repeated key is refused
    before anything is written. The merged partitions are checkpointed to the
    cluster's checkpoint folder first, so the overwrite never reads the files
    it replaces, and rerunning the same batch gives the same table.
    """
    batch = cut_lineage(batch)  # computed once, for the check and the merge
    assert_unique(batch, list(keys))
    merged = batch
    if _has_table(spark, path):
        old = spark.read.parquet(path)
        touched = batch.select(partition_col).distinct()
        # the touched days are few, so Spark broadcasts them by size and
        # dynamic partition pruning reads only those days of the table
        kept = (old.join(touched, partition_col, "left_semi")
                .join(batch.select(*keys), list(keys), "left_anti"))
        merged = batch.unionByName(kept.select(*batch.columns))
        merged = cut_lineage(merged.repartition(partition_col, *keys))
    (merged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))


def insert_missing(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append to the Parquet table at ``path`` the rows whose key it does not
    hold yet; existing rows are never updated or deleted.

    The new rows are found with a left anti-join on the keys and checkpointed
    before the append, so the write never reads the files it adds to, and
    running the same insert again adds nothing.
    """
    assert_unique(rows, list(keys))
    new = rows
    if _has_table(spark, path):
        new = rows.join(spark.read.parquet(path).select(*keys), list(keys), "left_anti")
    cut_lineage(new).write.mode("append").parquet(path)


def write_bucketed(df: DataFrame, path: str, table: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` in buckets of ``key``, sorted by it, as the catalog table ``table``.

    Joins and groupings on the key then need no shuffle among tables with as
    many buckets; by default, that is the session's number of shuffle
    partitions. A bucket is one file, written by one task, so keep this for
    tables in which no key has more than a few rows.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.mode("errorifexists").format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


_PUBLISHED_AS = "leasemart.published_as"  # property of a version's table: the view it was built for
_BUILT_BY = "leasemart.built_by"  # property of a version's table: the process that built it
_THIS_PROCESS = uuid.uuid4().hex


def versions(spark: SparkSession, name: str) -> dict[str, str]:
    """The tables that hold versions of the published view ``name``, each with the process that built it."""
    folder, _, view = name.rpartition(".")
    found = {}
    for row in spark.sql(f"SHOW TABLES {'IN ' + folder if folder else ''} LIKE '{view}__v*'").collect():
        table = f"{folder}.{row.tableName}" if folder else row.tableName
        properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        if properties.get(_PUBLISHED_AS) == name:
            found[table] = properties[_BUILT_BY]
    return found


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table that the published view ``name`` reads now."""
    if not spark.catalog.tableExists(name):
        return None
    return next((r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r.key == "leasemart.version"), None)


def superseded(spark: SparkSession, name: str) -> list[str]:
    """Versions of the view ``name`` that it no longer reads, whoever built them.

    Publishing drops only those of its own process. What earlier processes left
    is listed here, for whoever owns the catalog to drop.
    """
    return sorted(set(versions(spark, name)) - {current_version(spark, name)})


def publish_swap(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the catalog view ``name``, never leaving it missing.

    The rows are first written in full to a fresh versioned table; only then
    is the view repointed to it in one catalog call. A reader sees the old
    version or the new one, never a missing or half-written table. The tables
    themselves record which view they were built for and by which process, so
    versions are known in later processes, too (see :func:`superseded`).
    """
    spark = df.sparkSession
    version = f"{name}__v{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").saveAsTable(version)
    spark.sql(f"ALTER TABLE {version} SET TBLPROPERTIES ('{_PUBLISHED_AS}'='{name}', '{_BUILT_BY}'='{_THIS_PROCESS}')")
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('leasemart.version'='{version}') AS SELECT * FROM {version}")
    for table, built_by in versions(spark, name).items():
        if table != version and built_by == _THIS_PROCESS:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.table(name)
