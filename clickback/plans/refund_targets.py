"""The conversion that a refund of each user would retract, kept in a table that grows with each ledger day.

A merge reads the new ledger rows and the targets of their users, and adds the targets that changed. Nothing stored is
rewritten: the current target of a user and platform is the greatest of those stored, as a target is only ever replaced
by a later conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickback.functions.times import utc_date
from clickback.operators.refunds import ORIGINAL_COLUMNS, latest_sent_originals
from clickback.plans.common import open_run
from clickback.schemas import LEDGER
from clickback.session import checkpoint_root, new_work_dir
from clickback.sources.ledger import path_exists

KEY = ["user_id", "platform"]
_TYPES = {f.name: f.dataType.simpleString() for f in LEDGER}
_SCHEMA = ", ".join(f"{c} {_TYPES[c]}" for c in ORIGINAL_COLUMNS) + ", merged string"
_RANK = ["conversion_time", "event_id", "sent_at", "event_type", "click_id", "conversion_action"]


def read_targets(spark: SparkSession, location: str) -> DataFrame:
    """The current target of each user and platform, as ``latest_sent_originals`` gives it for all merged rows."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], _SCHEMA).drop("merged")
    stored = spark.read.schema(_SCHEMA).parquet(location)
    best = stored.groupBy(*KEY).agg(F.max(F.struct(*_RANK)).alias("best"))
    return best.select(*KEY, "best.*").select(*ORIGINAL_COLUMNS)


def merge_targets(spark: SparkSession, location: str, rows: DataFrame, name: str) -> DataFrame:
    """Merge ledger rows into the targets; returns those with another event than before, with ``old_event_id``.

    ``name`` says which rows these are, for example their day. Merging rows again changes nothing and returns nothing.
    """
    checkpoint_root(spark)
    old = read_targets(spark, location).select(*KEY, F.struct(*_RANK).alias("old"))
    new = latest_sent_originals(rows)
    better = new.join(old, KEY, "left").where(F.col("old").isNull() | (F.struct(*_RANK) > F.col("old"))).checkpoint()
    if not better.isEmpty():
        better.select(*ORIGINAL_COLUMNS).withColumn("merged", F.lit(name)).write.mode("append").partitionBy("merged").parquet(location)
    return better.select(*ORIGINAL_COLUMNS, F.col("old.event_id").alias("old_event_id")).where(~F.col("event_id").eqNullSafe(F.col("old_event_id")))


def merge_targets_by_day(spark: SparkSession, location: str, ledger: DataFrame, first: date) -> DataFrame:
    """Store the targets before day ``first``, then merge one day after the other; returns the changes of each day."""
    day = utc_date("sent_at")
    merge_targets(spark, location, ledger.where(F.coalesce(day < F.lit(first), F.lit(True))), "earlier")
    last = ledger.agg(F.max(day)).first()[0]
    changes = spark.createDataFrame([], "day date, user_id string, platform string, old_event_id string, "
                                        "new_event_id string, new_conversion_time timestamp")
    for number in range((last - first).days + 1 if last else 0):
        today = first + timedelta(days=number)
        changed = merge_targets(spark, location, ledger.where(day == F.lit(today)), str(today))
        changes = changes.unionAll(changed.select(
            F.lit(today).alias("day"), *KEY, "old_event_id", F.col("event_id").alias("new_event_id"),
            F.col("conversion_time").alias("new_conversion_time")))
    return changes


def merge_refund_targets(spark: SparkSession, source_dir: str, first: date | None = None) -> DataFrame:
    """Refund targets that changed on each ledger day from ``first`` on (by default 31 days before the run clock)."""
    src, cfg = open_run(spark, source_dir, clock=first is None)
    first = first or (cfg.require_as_of() - timedelta(days=31)).date()
    return merge_targets_by_day(spark, f"{new_work_dir(spark, 'targets')}/refund_targets", src.ledger, first)
