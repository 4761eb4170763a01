"""Reports on what the delivery ledger shows about retries, refunds, repeated people and waiting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickback.config import FAILED, FAMILIES, GOOGLE, PLATFORMS, REFUND, RETRACTED, RETRACTION, SENT, TRIAL_START, SyncConfig
from clickback.functions.identity import hash_email
from clickback.functions.times import utc_wall_clock
from clickback.operators.events import family_of
from clickback.operators.outcomes import BATCH_KEY, delivery_outcomes
from clickback.plans.common import labels, open_run, zero_fill
from clickback.plans.selections import attributable_pairs
from clickback.schemas import LEDGER_COLUMNS


def failure_recovery_by_error(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per platform and kind of error: failures, deliveries that failed so, and those that succeeded later.

    Error texts that differ only in numbers are one kind. Exact repeated rows count once.
    """
    src, _ = open_run(spark, source_dir, config, clock=False)
    pattern = F.regexp_replace("error_message", "[0-9]+", "#").alias("error_pattern")
    failed = (src.ledger.where(F.col("status") == FAILED).select(*LEDGER_COLUMNS).distinct()
              .groupBy("event_id", "platform", pattern)
              .agg(F.count(F.lit(1)).alias("failures"), F.min("sent_at").alias("failed_at")))
    succeeded = (src.ledger.where(F.col("status").isin(SENT, RETRACTED)).groupBy("event_id", "platform")
                 .agg(F.max("sent_at").alias("succeeded_at")))
    return (failed.join(succeeded, ["event_id", "platform"], "left").groupBy("platform", "error_pattern")
            .agg(F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("succeeded_at") > F.col("failed_at")).alias("recovered")))


def retraction_value_gap(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per month: what customers got back, and the value that Google cancelled for it.

    A retraction cancels the whole original, also for a partial refund. An original
    counts once, in the month of its first retraction.
    """
    src, _ = open_run(spark, source_dir, config, clock=False)
    google = src.ledger.where(F.col("platform") == GOOGLE)
    retractions = (google.where((F.col("status") == RETRACTED) & F.col("sent_at").isNotNull())
                   .select(*LEDGER_COLUMNS).distinct())
    month = F.to_date(F.date_trunc("month", utc_wall_clock("sent_at"))).alias("month")
    value = F.coalesce("conversion_value", F.lit(0.0))
    refunded = retractions.groupBy(month).agg(
        F.count(F.lit(1)).alias("retractions"), (F.lit(0.0) - F.sum(value)).alias("refunded_value"))
    originals = (retractions.where(F.col("original_event_id").isNotNull())
                 .groupBy(F.col("original_event_id").alias("event_id")).agg(F.min("sent_at").alias("sent_at")))
    values = (google.where((F.col("status") == SENT) & (F.col("event_type") != REFUND)).groupBy("event_id")
              .agg(F.max(F.struct("sent_at", "conversion_value"))["conversion_value"].alias("conversion_value")))
    cancelled = originals.join(values, "event_id", "left").groupBy(month).agg(F.sum(value).alias("cancelled_value"))
    return (zero_fill(refunded.join(cancelled, "month", "left"), ["cancelled_value"])
            .select("month", "retractions", "refunded_value", "cancelled_value",
                    (F.col("cancelled_value") - F.col("refunded_value")).alias("gap")))


def repeat_trial_people(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """People, known by their email hash, who started trials under at least two accounts."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    accounts = src.trials.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("event_id").alias("trials"), F.min("trial_started_at").alias("first"),
        F.max("trial_started_at").alias("last"))
    people = (src.dim_users.select("user_id", hash_email("email").alias("email_sha256"))
              .where(F.col("email_sha256").isNotNull()).distinct())
    return (people.join(accounts, "user_id").groupBy("email_sha256")
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("trials").alias("trials"),
                 F.min("first").alias("first_trial_at"), F.max("last").alias("last_trial_at"))
            .where(F.col("accounts") > 1))


def stream_backlog_lag(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per source: events that landed, those not yet recorded on every platform, and how long the oldest waits.

    Only events that can be sent at all count. A failed attempt is recorded; a
    conversion held back for a missing action is not.
    """
    src, cfg = open_run(spark, source_dir, config)
    as_of = F.lit(cfg.require_as_of())
    trials, payments = (t.where(F.col("ingested_at") < as_of) for t in (src.trials, src.payments))
    source = F.when(F.col("event_type") == TRIAL_START, "trials").otherwise("payments").alias("source")
    pairs = attributable_pairs(src.with_frames(trials=trials, payments=payments), cfg)
    recorded = src.ledger.groupBy("event_id", "platform").agg(F.lit(True).alias("recorded"))
    events = (pairs.select(source, "event_id", "platform").distinct()
              .join(recorded, ["event_id", "platform"], "left")
              .groupBy("source", "event_id").agg(F.max(F.col("recorded").isNull()).alias("waits")))
    landings = (trials.select(F.lit("trials").alias("source"), "event_id", "ingested_at")
                .unionByName(payments.select(F.lit("payments").alias("source"), F.col("payment_id").alias("event_id"),
                                             "ingested_at"))
                .groupBy("source", "event_id").agg(F.min("ingested_at").alias("landed_at")))
    counts = events.join(landings, ["source", "event_id"]).groupBy("source").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if("waits").alias("unrecorded"),
        F.min(F.when(F.col("waits"), F.col("landed_at"))).alias("oldest_landed_at"))
    lag = F.floor((F.unix_micros(as_of) - F.unix_micros("oldest_landed_at")) / 1_000_000).alias("lag_seconds")
    both = labels(spark, [("trials",), ("payments",)], "source string").join(counts, "source", "left")
    return zero_fill(both, ["landed", "unrecorded"]).select("source", "landed", "unrecorded", "oldest_landed_at", lag)


# --------------------------------------------------------------------------- tallies per step of a run

def _tallies(rows: DataFrame, total: str, rest: str) -> DataFrame:
    """Per step and platform, zeros included: all rows, successes, failures, and rows whose `success` is null."""
    ok = F.col("success")
    counts = rows.groupBy("step", "platform").agg(
        F.count(F.lit(1)).alias(total), F.count_if(ok).alias("succeeded"), F.count_if(~ok).alias("failed"),
        F.count_if(ok.isNull()).alias(rest))
    grid = labels(rows.sparkSession, [(s, p) for s in (*FAMILIES, REFUND) for p in PLATFORMS], "step string, platform string")
    columns = [total, "succeeded", "failed", rest]
    return zero_fill(grid.join(counts, ["step", "platform"], "left"), columns).select("step", "platform", *columns)


def run_tallies(recorded: DataFrame, held_back: DataFrame) -> DataFrame:
    """Per step and platform of a finished run: pairs to send, their outcomes and those held back."""
    step = family_of("event_type").alias("step")
    outcomes = recorded.select(step, "platform", (F.col("status") != FAILED).alias("success"))
    held = held_back.select(step, "platform", F.lit(None).cast("boolean").alias("success"))
    return _tallies(outcomes.unionByName(held), "pending", "held_back")


def run_step_tallies(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per step and platform of the last run: rows queued, their outcomes so far and those without an answer."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    step = F.when(F.col("kind") == RETRACTION, REFUND).otherwise(family_of("event_type")).alias("step")
    answered = delivery_outcomes(src.outbox, src.responses, cfg, ["platform", "kind", "event_type"])
    waiting = src.outbox.join(src.responses.select(*BATCH_KEY).distinct(), BATCH_KEY, "left_anti")
    rows = answered.select(step, "platform", "success").unionByName(
        waiting.select(step, "platform", F.lit(None).cast("boolean").alias("success")))
    return _tallies(rows, "queued", "unanswered")
