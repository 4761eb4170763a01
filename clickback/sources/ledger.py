"""The delivery ledger store: an append-only Parquet table.

Layout: ``<location>/append=<id>/sent_date=<day>/run_id=<run>/part-*.parquet``.
Each append has a folder of its own, so several runs can append at the same
time. A marker file, created once all its files are there, makes it visible:
readers see an append whole or not at all, and one that stopped halfway leaves
no rows. Inside, rows are partitioned by the UTC day of ``sent_at`` (so date
filters prune files) and by the run that wrote them. An append leaves out the
rows that its run has recorded already, so a step that runs again, on any day,
adds what is missing and nothing twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from clickback.functions.times import utc_date
from clickback.schemas import LEDGER, LEDGER_COLUMNS, LEDGER_REQUIRED
from clickback.sources.tables import conform


class LedgerConstraintError(ValueError):
    """Rows to append break the ledger's NOT NULL columns."""


def _fs_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_path(spark, location)
    return bool(fs.exists(path))


CLUSTERED_BY = ["event_type", "platform", "status"]
STORED = StructType(LEDGER.fields + [StructField("sent_date", DateType()), StructField("run_id", StringType())])
COMMITTED = "_committed"


def stored_rows(spark: SparkSession, location: str) -> DataFrame:
    """All rows of finished appends, with the partition columns ``sent_date`` and ``run_id``."""
    fs, path = _fs_path(spark, location)
    marks = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"append=*/{COMMITTED}")) or []
    folders = sorted(mark.getPath().getParent().toString() for mark in marks)
    if not folders:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", location).parquet(*folders).select(*STORED.names)


def write_append(rows: DataFrame, location: str, run_id: str) -> None:
    """Add ledger rows as one append, visible to readers once all of its files are written.

    Files are cut by size, so one day's rows are written by several tasks, each
    sorted by event type, platform and status, so that readers skip what they
    don't ask for.
    """
    spark, folder = rows.sparkSession, f"{location}/append={uuid.uuid4().hex}"
    (rows.select(*LEDGER_COLUMNS).withColumn("sent_date", utc_date("sent_at")).withColumn("run_id", F.lit(run_id))
     .hint("rebalance").sortWithinPartitions("sent_date", *CLUSTERED_BY)
     .write.partitionBy("sent_date", "run_id").parquet(folder))
    fs, path = _fs_path(spark, f"{folder}/{COMMITTED}")
    if not fs.createNewFile(path):
        raise RuntimeError(f"the append {folder} is marked as finished already")


def read_ledger(spark: SparkSession, location: str, condition: Column | None = None) -> DataFrame:
    """The ledger's declared columns; empty when just created.

    A ``condition`` may use the partition columns ``sent_date`` and ``run_id``, so
    that only the files of those days or runs are read.
    """
    rows = stored_rows(spark, location)
    return conform(rows if condition is None else rows.where(condition), LEDGER, "ad_conversion_log")


def sent_since(time: datetime) -> Column:
    """Condition for ``read_ledger``: rows sent at ``time`` or later, from the files of those days."""
    return (F.col("sent_date") >= F.lit(time.astimezone(timezone.utc).date())) & (F.col("sent_at") >= F.lit(time))


def ensure_ledger(spark: SparkSession, location: str) -> dict:
    """Create the ledger if absent; report whether it existed, is usable, and its rows.

    Existing rows are never touched. Usable means that the stored table has the
    declared columns with their types and that the location accepts new files.
    """
    existed = path_exists(spark, location)
    if not existed:
        fs, path = _fs_path(spark, location)
        fs.mkdirs(path)
    try:
        row_count = read_ledger(spark, location).count()
        # a ledger just created has no files to tell its columns
        stored = {f.name: f.dataType for f in (spark.read.parquet(location).schema if row_count or _has_files(spark, location) else LEDGER)}
        available = all(stored.get(f.name) == f.dataType for f in LEDGER) and _accepts_files(spark, location)
    except Exception:
        row_count, available = 0, False
    return {"existed": existed, "available": available, "row_count": row_count}


def _has_files(spark: SparkSession, location: str) -> bool:
    return bool(spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                .load(location).select("path").limit(1).count())


def _accepts_files(spark: SparkSession, location: str) -> bool:
    """Whether a file can be added; the empty one made to find out is removed again."""
    fs, path = _fs_path(spark, location)
    probe = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"_probe-{uuid.uuid4().hex}")
    try:
        created = fs.createNewFile(probe)
    except Py4JJavaError:
        return False
    return bool(created) and bool(fs.delete(probe, False))


def _missing_required() -> F.Column:
    missing = F.lit(False)
    for c in LEDGER_REQUIRED:
        missing = missing | F.col(c).isNull()
    return missing


def check_required(rows: DataFrame) -> int:
    """Rows to append; fails when any row lacks a NOT NULL ledger column (one pass for both)."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(_missing_required()).alias("bad")).first()
    if stats["bad"]:
        raise LedgerConstraintError(f"rows to append have nulls in required columns {list(LEDGER_REQUIRED)}")
    return stats["n"]


def unrecorded(rows: DataFrame, location: str, run_id: str) -> DataFrame:
    """The ``rows`` that run ``run_id`` has not recorded yet; a run records an event once per platform."""
    key = ["event_id", "event_type", "platform"]
    if path_exists(rows.sparkSession, location):
        rows = rows.join(read_ledger(rows.sparkSession, location, F.col("run_id") == run_id).select(*key), key, "left_anti")
    return rows.select(*LEDGER_COLUMNS)


def append_ledger(rows: DataFrame, location: str, run_id: str) -> int:
    """Append the ``rows`` that run ``run_id`` has not recorded yet; returns their number.

    ``rows`` should be materialized by the caller (they are read twice: the
    constraint check and the write). An empty input writes nothing.
    """
    out = unrecorded(rows, location, run_id)
    n = check_required(out)
    if n == 0:
        return 0
    write_append(out, location, run_id)
    return n


def seed_ledger(snapshot: DataFrame, location: str, run_id: str = "seed") -> int:
    """Load an existing ledger snapshot into the store as one run."""
    return append_ledger(snapshot, location, run_id)
