"""Where jobs keep intermediate results: the checkpoint folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of at most about 100 bytes that a join may send to every executor.
BROADCAST_ROWS = 300_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names it in `spark.checkpoint.dir`. A session on one machine without that
    setting gets a new temporary folder, since driver and tasks share its disk.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and (not context.master.startswith("local") or "cluster" in context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="spark-checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read from there, so lost executors cost no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def sent_if_few(rows: DataFrame) -> DataFrame:
    """Stored rows, to be sent to every executor if they are few; otherwise the join shuffles."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def stored_for_join(df: DataFrame) -> DataFrame:
    return sent_if_few(stored(df))
