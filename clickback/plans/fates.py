"""What became of every conversion on each ad platform, and why those that were not delivered were lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickback.config import GOOGLE, MICROSOFT, RETRACTED, SyncConfig
from clickback.functions.times import utc_date
from clickback.operators.attribution import enrich_events
from clickback.operators.events import conversion_events
from clickback.operators.exclusion import exhausted, sent_col, with_ledger_stats
from clickback.plans.common import open_run
from clickback.sources.tables import Sources

LATE_SECONDS = 30 * 86_400


def _events(src: Sources) -> DataFrame:
    """Every conversion once, with `late`: whether it landed only after the lookback of the runs had passed it."""
    def landed(late: bool) -> DataFrame:
        def chosen(facts: DataFrame, time: str) -> DataFrame:
            delay = F.unix_micros("ingested_at") - F.unix_micros(time)
            return facts.where(F.coalesce(delay > LATE_SECONDS * 1_000_000, F.lit(False)) == F.lit(late))
        return conversion_events(chosen(src.trials, "trial_started_at"), chosen(src.payments, "payment_at")).withColumn("late", F.lit(late))

    return landed(True).unionByName(landed(False)).dropDuplicates(["event_type", "event_id"])


def _per_platform(rows: DataFrame, keys: list[str], name: str, condition: Column | None = None) -> DataFrame:
    """Whether each key has a row that meets the condition, in one column per platform."""
    met = F.lit(True) if condition is None else condition
    return rows.groupBy(*keys).agg(*[F.max((F.col("platform") == p) & met).alias(f"{name}_{p}") for p in (GOOGLE, MICROSOFT)])


def fates(src: Sources, cfg: SyncConfig, runs: DataFrame) -> DataFrame:
    """event_type, event_id, conversion_time, conversion_value, platform and fate; two rows for each conversion.

    The first fate that holds counts: retracted, sent, no_click_id, exhausted (out of retries), open (still in the
    lookback), held_back (one of the `runs` found no action for it), late (landed after the lookback), missed.
    """
    events = enrich_events(_events(src), src.dim_users, src.dim_attribution, personal=False, hot_key_rows=cfg.hot_key_rows)
    usable = {GOOGLE: F.coalesce("conversion_gclid", "first_touch_gclid") != "", MICROSOFT: F.coalesce("conversion_msclkid", "first_touch_msclkid") != ""}
    once = events.groupBy("event_type", "event_id", "family", "conversion_time", "conversion_value", "late").agg(
        *[F.max(F.coalesce(has_id, F.lit(False))).alias(f"clicked_{p}") for p, has_id in usable.items()])
    retracted = _per_platform(src.ledger.where(F.col("status") == RETRACTED).select(F.col("original_event_id").alias("event_id"), "platform"),
                              ["event_id"], "retracted")
    unnamed = F.when(F.col("platform") == GOOGLE, F.col("resource_name").isNull()).otherwise(F.col("action_name").isNull())
    held_back = _per_platform(runs.where(unnamed), ["event_type", "event_id"], "held")
    judged = with_ledger_stats(once, src.ledger).join(retracted, "event_id", "left").join(held_back, ["event_type", "event_id"], "left")

    def fate(platform: str) -> Column:
        sent = F.col(sent_col(platform)) > 0
        return (F.when(sent & F.col(f"retracted_{platform}"), "retracted").when(sent, "sent")
                .when(~F.col(f"clicked_{platform}"), "no_click_id").when(exhausted(platform, "family", cfg.max_retries), "exhausted")
                .when(F.col("conversion_time") >= F.lit(cfg.cutoff), "open").when(F.col(f"held_{platform}"), "held_back")
                .when(F.col("late"), "late").otherwise("missed"))

    both = F.array(*[F.struct(F.lit(p).alias("platform"), fate(p).alias("fate")) for p in (GOOGLE, MICROSOFT)])
    return judged.select("event_type", "event_id", "conversion_time", "conversion_value", F.inline(both))


def conversion_fates(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Number and value of all conversions by month, platform, type and fate, to see where reporting loses revenue."""
    src, cfg = open_run(spark, source_dir, config)
    month = F.trunc(utc_date("conversion_time"), "month").alias("month")
    runs = spark.read.parquet(f"{source_dir.rstrip('/')}/run_history.parquet")
    return fates(src, cfg, runs).groupBy(month, "platform", "event_type", "fate").agg(
        F.count("*").alias("events"), F.sum("conversion_value").alias("value"))
