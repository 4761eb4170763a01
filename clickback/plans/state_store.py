"""A stored delivery-state table updated by key, one ledger day at a time.

Parquet has no MERGE, so the table is versioned: ``<location>/v=<n>-<id>/state``
holds the full state and ``.../applied`` the keys of the batches merged into
it; a version counts only once its ``_COMMITTED`` marker exists. Every attempt
writes a new folder, so nothing is ever overwritten or removed. An upsert reads the newest committed version, merges the new rows'
aggregate by (event_id, platform) - untouched keys keep their row - and
commits the next version. Re-applying a batch whose key is already recorded
changes nothing, and a crash before the marker leaves the previous version
current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickback.operators.state import STATE_COLUMNS, merge_states, state_of
from clickback.schemas import LEDGER, STATE
from clickback.sources.ledger import _fs_path, path_exists

MARKER = "_COMMITTED"
QUARANTINE = StructType(LEDGER.fields + [StructField("reason", StringType()), StructField("run_id", StringType())])


def _committed_versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    if not path_exists(spark, location):
        return []
    fs, path = _fs_path(spark, location)
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{MARKER}")):
            versions.append((int(name[2:].split("-")[0]), name))
    return sorted(versions)


def current_state(spark: SparkSession, location: str) -> tuple[int, DataFrame, set[str]]:
    """Newest committed version, its state and the batch keys applied to it."""
    versions = _committed_versions(spark, location)
    if not versions:
        return 0, spark.createDataFrame([], STATE), set()
    v, folder = versions[-1]
    state = spark.read.schema(STATE).parquet(f"{location}/{folder}/state").select(*STATE_COLUMNS)
    applied = {r["batch_key"] for r in spark.read.parquet(f"{location}/{folder}/applied").collect()}
    return v, state, applied


def upsert_state(spark: SparkSession, location: str, rows: DataFrame, batch_key: str) -> DataFrame:
    """Merge the ledger ``rows`` of batch ``batch_key`` into the stored state; return the state.

    The applied-key list grows by one key per merged batch (one per day), so
    reading it on the driver is bounded by the number of runs.
    """
    v, prior, applied = current_state(spark, location)
    if batch_key in applied:
        return prior
    merged = merge_states(prior, state_of(rows)) if v else state_of(rows)
    target = f"{location}/v={v + 1:06d}-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(f"{target}/state")
    keys = sorted(applied | {batch_key})
    spark.createDataFrame([(k,) for k in keys], "batch_key string").coalesce(1) \
        .write.parquet(f"{target}/applied")
    fs, path = _fs_path(spark, f"{target}/{MARKER}")
    fs.create(path, True).close()
    return spark.read.schema(STATE).parquet(f"{target}/state").select(*STATE_COLUMNS)


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Flagged ledger rows of every run (empty when nothing was ever flagged)."""
    return spark.read.schema(QUARANTINE).parquet(location)


def write_quarantine(flagged: DataFrame, location: str, run_id: str) -> None:
    """Store flagged ledger rows (with their reason) under one run; the ledger is not touched."""
    (flagged.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(location))
