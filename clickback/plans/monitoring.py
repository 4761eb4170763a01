"""Monitoring reports and audits over the delivery ledger and the sources.

All are grouped aggregates whose partial aggregation runs before the
shuffle, so a hot account or a hot day is reduced map-side. "Exact repeated
rows count once" is a full-row ``distinct`` of only the rows a report needs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickback.config import (
    EVENT_TYPES,
    FAILED,
    GOOGLE,
    MICROSOFT,
    PLATFORMS,
    REFUND,
    RETRACTED,
    SENT,
    STATUSES,
    SyncConfig,
)
from clickback.functions.times import utc_date, utc_wall_clock
from clickback.operators.events import family_of
from clickback.plans.common import labels, open_run, zero_fill
from clickback.plans.selections import refund_matches_all
from clickback.schemas import LEDGER_COLUMNS

MICROS_PER_HOUR = 3_600_000_000


def ledger_status_report(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Ledger rows of the last day by status, platform and event type, sorted by those keys."""
    src, cfg = open_run(spark, source_dir, config)
    since = cfg.require_as_of() - timedelta(days=1)
    return (
        src.ledger.where(F.col("sent_at") >= F.lit(since))
        .groupBy("status", "platform", "event_type").agg(F.count(F.lit(1)).alias("n"))
        .orderBy("status", "platform", "event_type")
    )


def recent_failures_report(spark: SparkSession, source_dir: str, config: SyncConfig | None = None,
                           n: int = 20) -> DataFrame:
    """The ``n`` newest failed attempts (a distributed top-k, not a full sort)."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return (
        src.ledger.where(F.col("status") == FAILED)
        .select("event_id", "event_type", "platform", "error_message", "sent_at")
        .orderBy(F.col("sent_at").desc(), F.col("event_id").asc(), F.col("platform").asc())
        .limit(n)
    )


def run_summary(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Outcomes of the last run day per platform, zeros included, and total failures."""
    src, cfg = open_run(spark, source_dir, config)
    day = (cfg.require_as_of() - timedelta(days=1)).date()
    return outcome_summary(src.ledger.where(utc_date("sent_at") == F.lit(day)))


def outcome_summary(rows: DataFrame) -> DataFrame:
    """Sent, retracted and failed rows per platform, zeros included, and failures of both.

    One global aggregate (partial per task) unfolded into one row per
    platform: no window over a single partition and no join.
    """
    counts = {}
    aggs = []
    for p in PLATFORMS:
        for status in (SENT, RETRACTED, FAILED):
            name = f"{p}_{status}"
            counts[(p, status)] = F.col(name)
            aggs.append(F.count_if((F.col("platform") == p) & (F.col("status") == status)).alias(name))
    total = counts[(PLATFORMS[0], FAILED)] + counts[(PLATFORMS[1], FAILED)]
    per_platform = F.array(*[
        F.struct(F.lit(p).alias("platform"), counts[(p, SENT)].alias("sent"),
                 counts[(p, RETRACTED)].alias("retracted"), counts[(p, FAILED)].alias("failed"),
                 total.alias("total_failed"))
        for p in PLATFORMS])
    return rows.agg(*aggs).select(F.inline(per_platform))


def outcome_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Sent, retracted and failed rows per ``by`` (e.g. run step, event type, batch)."""
    return rows.groupBy(*by).agg(
        F.count_if(F.col("status") == SENT).alias("sent"),
        F.count_if(F.col("status") == RETRACTED).alias("retracted"),
        F.count_if(F.col("status") == FAILED).alias("failed"))


def net_conversion_value_daily(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Value delivered per UTC send day and platform, net of retracted refunds."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    rows = src.ledger.where(F.col("status").isin(SENT, RETRACTED)).select(*LEDGER_COLUMNS).distinct()
    value = F.coalesce(F.col("conversion_value"), F.lit(0.0))
    return (
        rows.groupBy(utc_date("sent_at").alias("sent_date"), "platform")
        .agg(F.sum(F.when(F.col("status") == SENT, value).otherwise(0.0)).alias("sent_value"),
             F.sum(F.when(F.col("status") == RETRACTED, value).otherwise(0.0)).alias("retracted_value"))
        .withColumn("net_value", F.col("sent_value") + F.col("retracted_value"))
    )


def send_latency_percentiles(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Approximate p50, p90 and p99 hours from conversion to delivery per platform and type.

    ``n`` counts the distinct sent rows of the group; rows without a send time
    have no latency and are left out of the percentiles.
    """
    src, _ = open_run(spark, source_dir, config, clock=False)
    rows = src.ledger.where(F.col("status") == SENT).select(*LEDGER_COLUMNS).distinct()
    hours = ((F.unix_micros("sent_at") - F.unix_micros("conversion_time")) / MICROS_PER_HOUR).alias("h")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], 10000)
    return (
        rows.groupBy("platform", "event_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("platform", "event_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_daily_converted_users(spark: SparkSession, source_dir: str,
                                 config: SyncConfig | None = None) -> DataFrame:
    """Estimated distinct users with a delivered conversion per UTC day and platform (HLL++)."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return (
        src.ledger.where((F.col("status") == SENT) & F.col("user_id").isNotNull())
        .groupBy(utc_date("sent_at").alias("sent_date"), "platform")
        .agg(F.approx_count_distinct("user_id", 0.005).cast("double").alias("users_approx"))
    )


def attempts_to_success_distribution(spark: SparkSession, source_dir: str,
                                     config: SyncConfig | None = None) -> DataFrame:
    """Histogram per platform of failed attempts before the first successful delivery."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    rows = src.ledger.where(F.col("status").isin(SENT, FAILED)).select(*LEDGER_COLUMNS).distinct()
    pair = Window.partitionBy("event_id", "platform")
    first_sent = F.min(F.when(F.col("status") == SENT, F.col("sent_at"))).over(pair)
    has_sent = F.max((F.col("status") == SENT).cast("int")).over(pair)
    per_pair = (
        rows.withColumn("first_sent", first_sent).withColumn("has_sent", has_sent)
        .where(F.col("has_sent") == 1)
        .groupBy("event_id", "platform")
        .agg(F.count_if((F.col("status") == FAILED) & (F.col("sent_at") < F.col("first_sent")))
             .alias("failed_before"))
    )
    return per_pair.groupBy("platform", "failed_before").agg(F.count(F.lit(1)).alias("pairs"))


def exhausted_events_report(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Dead letters: pairs out of retries in a family and never delivered on that platform."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    ledger = src.ledger
    failed = ledger.where(F.col("status") == FAILED).withColumn("family", family_of("event_type"))
    key = ["family", "event_id", "platform"]
    w = Window.partitionBy(*key)
    stats = (
        failed.withColumn("fail_count", F.count(F.lit(1)).over(w))
        .withColumn("last_failed_at", F.max("sent_at").over(w))
        .where(F.col("fail_count") >= cfg.max_retries)
        .groupBy(*key)
        .agg(F.first("fail_count").alias("fail_count"), F.first("last_failed_at").alias("last_failed_at"),
             F.min(F.when(F.col("sent_at") == F.col("last_failed_at"), F.col("error_message"))).alias("last_error"))
    )
    settled = ledger.where(F.col("status").isin(SENT, RETRACTED)).select("event_id", "platform").distinct()
    return stats.join(settled, ["event_id", "platform"], "left_anti").select(
        "family", "event_id", "platform", "fail_count", "last_failed_at", "last_error")


def duplicate_sends_audit(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Events delivered more than once to the same platform."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return (
        src.ledger.where(F.col("status") == SENT)
        .groupBy("event_id", "platform")
        .agg(F.count(F.lit(1)).alias("sent_rows"), F.countDistinct("sent_at").alias("distinct_runs"),
             F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"))
        .where(F.col("sent_rows") > 1)
    )


def top_error_messages(spark: SparkSession, source_dir: str, config: SyncConfig | None = None,
                       n: int = 10) -> DataFrame:
    """The ``n`` most frequent error texts per platform (a per-group top-k)."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    counts = (src.ledger.where((F.col("status") == FAILED) & F.col("error_message").isNotNull())
              .groupBy("platform", "error_message").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("platform").orderBy(F.col("n").desc(), F.col("error_message").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("platform", F.col("rank").cast("int").alias("rank"), "error_message", "n"))


def ledger_orphan_events(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Ledger entries about conversions that exist in neither trials nor payments."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    known = (src.trials.select(F.col("event_id")).unionByName(src.payments.select(F.col("payment_id").alias("event_id")))
             .where(F.col("event_id").isNotNull()))
    return (
        src.ledger.where(F.col("event_type") != REFUND)
        .join(known, "event_id", "left_anti")
        .groupBy("event_id", "platform", "event_type")
        .agg(F.count(F.lit(1)).alias("n"), F.min("sent_at").alias("first_sent_at"))
    )


def ledger_value_mismatches(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Sent payment conversions whose ledger value or time differs from the source payment."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    sent = (src.ledger.where((F.col("status") == SENT) & ~F.col("event_type").isin("trial_start", REFUND))
            .select(*LEDGER_COLUMNS).distinct())
    pays = src.payments.select(F.col("payment_id").alias("event_id"), F.col("amount").alias("source_amount"),
                               F.col("payment_at").alias("source_time")).distinct()
    joined = sent.join(pays, "event_id", "inner")
    differs = ~F.col("conversion_value").eqNullSafe(F.col("source_amount")) | \
        ~F.col("conversion_time").eqNullSafe(F.col("source_time"))
    return joined.where(differs).select(
        "event_id", "platform", "sent_at", F.col("conversion_value").alias("ledger_value"), "source_amount",
        F.col("conversion_time").alias("ledger_time"), "source_time")


def late_arriving_events(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Trials and payments per UTC event month: total, landed after the lookback, dated ahead."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    limit = cfg.lookback_days * 86_400_000_000
    parts = [
        src.trials.select(F.lit("trials").alias("source"), F.col("trial_started_at").alias("t"), "ingested_at"),
        src.payments.select(F.lit("payments").alias("source"), F.col("payment_at").alias("t"), "ingested_at"),
    ]
    rows = parts[0].unionByName(parts[1]).where(F.col("t").isNotNull())
    delay = F.unix_micros("ingested_at") - F.unix_micros("t")
    return rows.groupBy("source", F.to_date(F.date_trunc("month", utc_wall_clock("t"))).alias("event_month")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(delay > limit).alias("late"),
        F.count_if(F.col("t") > F.col("ingested_at")).alias("ahead"))


def duplicate_dimension_users(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """User ids repeated in either user dimension, with their distinct whole rows."""
    src, _ = open_run(spark, source_dir, config, clock=False)

    def dups(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(name).alias("table_name"), "user_id", "rows", "distinct_rows"))

    return dups(src.dim_users, "dim_users").unionByName(dups(src.dim_attribution, "dim_attribution"))


def personal_data_coverage(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Users matchable by hashed email, by hashed name with address, and by country."""
    from clickback.functions.identity import normalized_email, normalized_name
    from clickback.functions.text import clean

    src, _ = open_run(spark, source_dir, config, clock=False)
    u = src.dim_users.select(
        "user_id",
        normalized_email("email").isNotNull().alias("e"),
        (normalized_name("first_name").isNotNull() | normalized_name("last_name").isNotNull()).alias("n"),
        clean("country").isNotNull().alias("c"))
    per_user = u.groupBy("user_id").agg(F.max("e").alias("e"), F.max("n").alias("n"), F.max("c").alias("c"),
                                        F.max(F.col("e") & F.col("n")).alias("b"))
    return per_user.agg(
        F.count(F.lit(1)).alias("users"), F.count_if("e").alias("with_email"), F.count_if("n").alias("with_name"),
        F.count_if("c").alias("with_country"), F.count_if("b").alias("with_both"))


def refund_original_anomalies(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Refund matches whose original is later, already retracted, or shared by other refunds."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    m = refund_matches_all(src, hot_key_rows=cfg.hot_key_rows).select(
        "event_id", "platform", "original_event_id", "conversion_time", "original_conversion_time")
    later = m.where(F.col("original_conversion_time") > F.col("conversion_time")).select(
        "event_id", "platform", F.lit("original_after_refund").alias("anomaly"), "original_event_id")
    # One row per retracted original: how many distinct refunds retracted it, and one of them. A match is
    # flagged when some other refund did, without pairing every match with every retraction.
    retracted = src.ledger.where((F.col("status") == RETRACTED) & F.col("event_id").isNotNull()).groupBy(
        "platform", "original_event_id").agg(F.count_distinct("event_id").alias("_by"),
                                             F.min("event_id").alias("_one"))
    other = (F.col("_by") > 1) | (F.col("_one") != F.col("event_id"))
    already = (m.join(retracted, ["platform", "original_event_id"], "inner").where(other)
               .select("event_id", "platform", F.lit("original_already_retracted").alias("anomaly"),
                       "original_event_id"))
    sharing = m.groupBy("platform", "original_event_id").agg(F.count_distinct("event_id").alias("refunds"))
    shared = (m.join(sharing.where(F.col("refunds") > 1), ["platform", "original_event_id"], "inner")
              .select("event_id", "platform", F.lit("shared_original").alias("anomaly"), "original_event_id"))
    return later.unionByName(already).unionByName(shared).distinct()


def retraction_coverage(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per platform: matched refunds retracted, failed only, or still pending."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    pairs = refund_matches_all(src, hot_key_rows=cfg.hot_key_rows).select("event_id", "platform").distinct()
    facts = src.ledger.where(F.col("status").isin(SENT, RETRACTED, FAILED)).groupBy("event_id", "platform").agg(
        F.count_if(F.col("status").isin(SENT, RETRACTED)).alias("ok"), F.count_if(F.col("status") == FAILED).alias("bad"))
    joined = pairs.join(facts, ["event_id", "platform"], "left")
    state = (F.when(F.coalesce(F.col("ok"), F.lit(0)) > 0, F.lit("retracted"))
             .when(F.coalesce(F.col("bad"), F.lit(0)) > 0, F.lit("failed_only")).otherwise(F.lit("pending")))
    counts = joined.groupBy("platform").agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(state == "retracted").alias("retracted"),
        F.count_if(state == "failed_only").alias("failed_only"), F.count_if(state == "pending").alias("pending"))
    out = labels(spark, [(p,) for p in PLATFORMS], "platform string").join(counts, "platform", "left")
    return zero_fill(out, ["matched", "retracted", "failed_only", "pending"]).select(
        "platform", "matched", "retracted", "failed_only", "pending")


def validate_source_tables(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per source: rows, missing keys, repeated keys, exact repeats and missing event times.

    Each source is read with its declared column types; a missing or mistyped
    column fails the job.
    """
    src, _ = open_run(spark, source_dir, config, clock=False)
    specs = [
        ("trials", src.trials, "event_id", "trial_started_at"),
        ("payments", src.payments, "payment_id", "payment_at"),
        ("dim_users", src.dim_users, "user_id", None),
        ("dim_attribution", src.dim_attribution, "user_id", None),
        ("ad_conversion_log", src.ledger, "event_id", "conversion_time"),
    ]
    parts = []
    for name, df, key, time_col in specs:
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            (F.count(key) - F.count_distinct(key)).alias("repeated_keys"),
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*df.columns))).alias("exact_repeats"),
            (F.count_if(F.col(time_col).isNull()) if time_col else F.lit(0).cast("bigint")).alias("null_times"),
        )
        parts.append(stats.select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rules(ledger: DataFrame) -> DataFrame:
    """One row per (ledger row, broken rule) with the rule's name in ``reason``."""
    required = ["event_id", "event_type", "platform", "conversion_time", "status"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    checks = [
        ("missing_required", missing),
        ("unknown_status", F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES)),
        ("unknown_platform", F.col("platform").isNotNull() & ~F.col("platform").isin(GOOGLE, MICROSOFT)),
        ("unknown_event_type", F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES)),
        ("retracted_non_refund", (F.col("status") == RETRACTED) & (F.col("event_type") != REFUND)),
        ("refund_without_original", (F.col("event_type") == REFUND) & F.col("original_event_id").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))
    return ledger.select("*", F.explode(reasons).alias("reason"))


def quarantine_invalid_ledger_rows(spark: SparkSession, source_dir: str,
                                   config: SyncConfig | None = None) -> DataFrame:
    """Ledger rows that break the ledger's own rules, one row per broken rule."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return quarantine_rules(src.ledger).select("event_id", "platform", "status", "sent_at", "reason")



def delivery_batch_latency(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Seconds from outbox preparation to the stored answer, per platform and kind.

    One row per (platform, kind) with answered batches: batches, and the
    average and greatest delay, where a batch's delay runs from its earliest
    ``prepared_at`` to its latest answer.
    """
    from clickback.operators.outcomes import latest_responses

    src, _ = open_run(spark, source_dir, config, clock=False)
    key = ["platform", "kind", "batch_id"]
    prepared = src.outbox.groupBy(*key).agg(F.min("prepared_at").alias("prepared_at"))
    answered = latest_responses(src.responses).select(*key, "received_at")
    delay = (F.unix_micros("received_at") - F.unix_micros("prepared_at")) / 1_000_000
    return (prepared.join(answered, key, "inner").withColumn("delay", delay)
            .groupBy("platform", "kind")
            .agg(F.count(F.lit(1)).alias("batches"), F.avg("delay").alias("avg_seconds"),
                 F.max("delay").alias("max_seconds")))


def expiring_pending_pairs(spark: SparkSession, source_dir: str, config: SyncConfig | None = None,
                           days: int = 7) -> DataFrame:
    """Pending pairs that leave the lookback within ``days`` days: the conversions about to be lost.

    Per platform and family: pairs whose event time falls before the cutoff
    ``days`` days from now, and the conversion value they carry.
    """
    from clickback.plans.selections import pending_pairs

    src, cfg = open_run(spark, source_dir, config)
    horizon = cfg.cutoff + timedelta(days=days)
    return (pending_pairs(src, cfg).where(F.col("conversion_time") < F.lit(horizon))
            .groupBy("platform", family_of("event_type").alias("family"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("value")))
