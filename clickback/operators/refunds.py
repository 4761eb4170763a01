"""Match refunds to the conversion they retract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.config import REFUND, SENT
from clickback.operators.joins import HOT_KEY_ROWS, split_skewed_join
from clickback.operators.timelines import running_max, running_sum

ORIGINAL_COLUMNS = ["user_id", "platform", "event_id", "event_type", "click_id", "conversion_time",
                    "conversion_action", "sent_at"]


def latest_sent_originals(ledger: DataFrame) -> DataFrame:
    """Newest ``sent`` non-refund ledger row per (user_id, platform), all history.

    Newest by ``conversion_time``, ties by greatest ``event_id``, then greatest
    ``sent_at``. Written as a grouped ``max`` over an ordered struct instead of
    a ranking window: the aggregate is partial on the map side, so an account
    holding a large share of the ledger is reduced before the shuffle rather
    than sorted in one task.
    """
    best = F.max(F.struct(
        F.col("conversion_time"), F.col("event_id"), F.col("sent_at"),
        F.col("event_type"), F.col("click_id"), F.col("conversion_action"),
    )).alias("best")
    return (
        ledger.where((F.col("status") == SENT) & (F.col("event_type") != REFUND) & F.col("user_id").isNotNull())
        .groupBy("user_id", "platform")
        .agg(best)
        .select("user_id", "platform", "best.event_id", "best.event_type", "best.click_id",
                "best.conversion_time", "best.conversion_action", "best.sent_at")
    )


def match_refunds(refunds: DataFrame, originals: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Pair each refund with its user's latest original on each platform (0 to 2 rows).

    No time condition: the original may be later than the refund, a free
    trial, or already retracted, and several refunds may share one original.
    """
    o = originals.select(
        "user_id", "platform",
        F.col("event_id").alias("original_event_id"),
        "click_id",
        F.col("conversion_time").alias("original_conversion_time"),
        F.col("conversion_action").alias("original_conversion_action"),
    )
    return split_skewed_join(refunds, o, "user_id", "inner", hot_key_rows).select(
        "event_id", "event_type", "user_id", "conversion_time", "conversion_value", "original_event_id",
        "platform", "click_id", "original_conversion_time", "original_conversion_action",
    )


def match_refunds_one_to_one(refunds: DataFrame, ledger: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Pair each refund with a paid conversion of its own: the latest before it that no earlier refund took.

    Originals are sent conversions with a value above 0. Each platform is matched
    by itself; refunds without such an original have no row. Repeated rows, and rows
    without a user or time, change nothing.

    Refunds take conversions like closing brackets take opening ones. Along a
    user's timeline a conversion raises a level by one and a refund lowers it, so
    a refund belongs to the latest conversion that rose to the level it leaves.
    """
    paid = ledger.where((F.col("status") == SENT) & (F.col("event_type") != REFUND) & (F.col("conversion_value") > 0)
                        & F.col("user_id").isNotNull())
    originals = paid.groupBy("user_id", "platform", "event_id").agg(F.max("conversion_time").alias("conversion_time"))
    once = refunds.where(F.col("user_id").isNotNull() & F.col("conversion_time").isNotNull()).groupBy("event_id").agg(
        F.min(F.struct("user_id", "conversion_time", "conversion_value")).alias("refund")).select("event_id", "refund.*")
    platforms = originals.select("user_id", "platform").distinct()
    key, order = ["user_id", "platform"], ["conversion_time", "is_refund", "event_id"]
    rows = originals.withColumn("conversion_value", F.lit(None).cast("double")).withColumn("is_refund", F.lit(0)).unionByName(
        split_skewed_join(once, platforms, "user_id", "inner", hot_key_rows).withColumn("is_refund", F.lit(1)))
    levels = running_sum(rows, key, order, 1 - 2 * F.col("is_refund"), "level").withColumn("level", F.col("level") + F.col("is_refund"))
    original = F.when(F.col("is_refund") == 0, F.struct("conversion_time", "event_id"))
    matched = running_max(levels, [*key, "level"], order, original, "original")
    return matched.where((F.col("is_refund") == 1) & F.col("original").isNotNull()).select(
        "event_id", "platform", "user_id", "conversion_time", "conversion_value",
        F.col("original.event_id").alias("original_event_id"), F.col("original.conversion_time").alias("original_conversion_time"))
