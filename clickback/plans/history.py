"""Time-aware analytics: trial cohorts, backlog replay and the delivery state.

Neither job pairs rows within a user: a hot account would turn such a join
into a quadratic blow-up in one task. They use per-bucket windows and
windows over small per-key summaries instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickback.config import FAILED, GOOGLE, MICROSOFT, PLATFORMS, SENT, SyncConfig
from clickback.functions.times import utc_date, utc_wall_clock
from clickback.operators.attribution import enrich_events, resolve_click_ids, route_by_platform
from clickback.operators.events import family_of, payment_event_type, refund_events
from clickback.operators.state import state_of
from clickback.operators.timelines import running_max
from clickback.plans.common import labels, open_run, zero_fill

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def next_event_after(starts: DataFrame, hits: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """For each start row, the first hit time ``>= t`` with the same ``key``, as ``next_t``.

    Both inputs have columns ``key`` and ``t``; starts may carry more columns.
    Rows are cut into (key, time bucket) partitions, so a key with many rows
    is spread over many tasks. Inside a bucket a window finds the next hit;
    across buckets a window over one summary row per (key, bucket) finds the
    first hit of the next non-empty bucket.
    """
    bucket = F.floor(F.unix_micros("t") / bucket_micros)
    extra = [c for c in starts.columns if c not in ("key", "t")]
    s = starts.select("key", "t", bucket.alias("_b"), F.lit(0).alias("_kind"), F.struct(*extra).alias("_p"))
    h = hits.select("key", "t", bucket.alias("_b"), F.lit(1).alias("_kind"),
                    F.lit(None).cast(s.schema["_p"].dataType).alias("_p"))
    # Backwards in time, so that the windows grow row by row instead of being computed anew for each.
    within = (Window.partitionBy("key", "_b").orderBy(F.desc("t"), F.desc("_kind"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = (s.unionByName(h)
              .withColumn("_next", F.min(F.when(F.col("_kind") == 1, F.col("t"))).over(within))
              .where(F.col("_kind") == 0))
    firsts = h.groupBy("key", "_b").agg(F.min("t").alias("_first"))
    start_buckets = s.select("key", "_b").distinct().withColumn("_first", F.lit(None).cast("timestamp"))
    later = Window.partitionBy("key").orderBy(F.desc("_b")).rangeBetween(Window.unboundedPreceding, -1)
    after = (start_buckets.unionByName(firsts)
             .withColumn("_after", F.min("_first").over(later))
             .groupBy("key", "_b").agg(F.min("_after").alias("_after")))
    return (marked.join(after, ["key", "_b"], "left")
            .select("key", "t", "_p.*", F.coalesce("_next", "_after").alias("next_t")))


def trial_to_paid_conversion(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Weekly trial cohorts (Monday, UTC) and how many users start paying within 30 days."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    trials = src.trials.where(F.col("user_id").isNotNull() & F.col("trial_started_at").isNotNull()).select(
        F.col("user_id").alias("key"), F.col("trial_started_at").alias("t"),
        F.to_date(F.date_trunc("week", utc_wall_clock("trial_started_at"))).alias("week_start"))
    paid = src.payments.where(
        (F.col("payment_type") == "initial_subscription") & (F.col("payment_status") == "completed")
        & (F.col("amount") > 0) & F.col("user_id").isNotNull() & F.col("payment_at").isNotNull()
    ).select(F.col("user_id").alias("key"), F.col("payment_at").alias("t"))
    window = cfg.lookback_days * DAY_MICROS
    matched = next_event_after(trials, paid).withColumn(
        "converted", F.coalesce(F.unix_micros("next_t") - F.unix_micros("t") < window, F.lit(False)))
    per_user = matched.groupBy("week_start", "key").agg(F.max("converted").alias("converted"))
    return per_user.groupBy("week_start").agg(F.count(F.lit(1)).alias("trial_users"),
                                              F.count_if("converted").alias("converted_users"))


def trial_value_by_ad_source(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """What trials earn in their first 30 days, by the month they began in and the ad platforms they can be traced to.

    Trials count once the whole time has passed. A payment or refund belongs to its user's latest trial before it.
    """
    src, cfg = open_run(spark, source_dir, config)
    known = src.trials.where(F.col("user_id").isNotNull() & F.col("trial_started_at").isNotNull())
    trials = known.groupBy("event_id").agg(F.min(F.struct("user_id", "trial_started_at")).alias("t")).select("event_id", "t.*")
    bought = ((F.col("payment_status") == "completed") & (F.col("amount") > 0)
              & F.col("payment_type").isin("initial_subscription", "renewal", "order"))
    amounts = src.payments.where(bought).select("payment_id", "user_id", "payment_at", "amount").unionByName(
        refund_events(src.payments).select(F.col("event_id").alias("payment_id"), "user_id", F.col("conversion_time").alias("payment_at"),
                                           F.col("conversion_value").alias("amount")))
    paid = amounts.where(F.col("user_id").isNotNull() & F.col("payment_at").isNotNull()).groupBy("payment_id").agg(
        F.min(F.struct("user_id", "payment_at", "amount")).alias("p")).select("p.*")
    timeline = trials.select("user_id", F.col("trial_started_at").alias("t"), F.lit(0).alias("paid"), "event_id", F.lit(0.0).alias("amount")) \
        .unionByName(paid.select("user_id", F.col("payment_at").alias("t"), F.lit(1).alias("paid"), F.lit(None).cast("string").alias("event_id"), "amount"))
    trial = F.when(F.col("paid") == 0, F.struct("t", "event_id"))
    earned = running_max(timeline, ["user_id"], ["t", "paid"], trial, "trial").where(
        (F.col("paid") == 1) & (F.unix_micros("t") - F.unix_micros("trial.t") < cfg.lookback_days * DAY_MICROS))
    value = earned.groupBy("trial.event_id").agg(F.sum("amount").alias("revenue"), F.max(F.col("amount") > 0).alias("paying"))
    ripe = trials.where(F.col("trial_started_at") < F.lit(cfg.cutoff))
    traced = enrich_events(ripe, src.dim_users, src.dim_attribution, personal=False, hot_key_rows=cfg.hot_key_rows)
    google, microsoft = (F.coalesce(F.max(F.coalesce(f"conversion_{click}", f"first_touch_{click}") != ""), F.lit(False))
                         for click in ("gclid", "msclkid"))
    source = F.when(google & microsoft, "both").when(google, GOOGLE).when(microsoft, MICROSOFT).otherwise("none")
    month = F.to_date(F.date_trunc("month", utc_wall_clock(F.min("trial_started_at"))))
    sourced = traced.groupBy("event_id").agg(month.alias("month"), source.alias("ad_source"))
    revenue = F.coalesce(F.sum("revenue"), F.lit(0.0))
    return sourced.join(value, "event_id", "left").groupBy("month", "ad_source").agg(
        F.count(F.lit(1)).alias("trials"), F.count_if("paying").alias("paying_trials"), revenue.alias("revenue"),
        (revenue / F.count(F.lit(1))).alias("value_per_trial"))


def daily_backlog_history(spark: SparkSession, source_dir: str, config: SyncConfig | None = None,
                          days: int = 31) -> DataFrame:
    """Pending pairs per platform at the start of each of the ``days`` days before the run.

    One plan replays every day: a pair is pending from the day after it was
    loaded until it leaves the lookback, is sent or runs out of retries. The
    ledger is reduced to the latter two times per pair and joined to the pairs
    before they are counted on each of their days.
    """
    src, cfg = open_run(spark, source_dir, config)
    as_of = cfg.require_as_of()
    first_day = (as_of - timedelta(days=days)).date()
    last_day = (as_of - timedelta(days=1)).date()
    # Only rows inside some replayed day's lookback and loaded before the last day can count: both bounds
    # are plain column predicates that reach the scans.
    earliest = as_of - timedelta(days=days + cfg.lookback_days)
    loaded_by = as_of - timedelta(days=1)
    trials = src.trials.where((F.col("trial_started_at") >= F.lit(earliest))
                              & (F.col("ingested_at") < F.lit(loaded_by))).select(
        "event_id", F.lit("trial_start").alias("event_type"), "user_id",
        F.col("trial_started_at").alias("conversion_time"), "ingested_at")
    payments = src.payments.where((F.col("payment_at") >= F.lit(earliest))
                                  & (F.col("ingested_at") < F.lit(loaded_by))).select(
        F.col("payment_id").alias("event_id"), payment_event_type(False).alias("event_type"), "user_id",
        F.col("payment_at").alias("conversion_time"), "ingested_at").where(F.col("event_type").isNotNull())
    events = trials.unionByName(payments).withColumn("family", family_of("event_type"))
    routed = route_by_platform(
        resolve_click_ids(enrich_events(events, src.dim_users, src.dim_attribution, personal=False,
                                        hot_key_rows=cfg.hot_key_rows)),
        ["event_id", "event_type", "family", "ingested_at", "conversion_time"]).drop("click_id").distinct()
    # Day D counts a row when ingested_at < D and conversion_time >= D - lookback.
    lo = F.greatest(F.date_add(utc_date("ingested_at"), 1), F.lit(first_day))
    hi = F.least(F.date_add(utc_date("conversion_time"), cfg.lookback_days), F.lit(last_day))
    pairs = routed.groupBy("event_id", "event_type", "family", "platform").agg(
        F.min(lo).alias("lo"), F.max(hi).alias("hi"))
    ledger = src.ledger
    first_sent = ledger.where(F.col("status") == SENT).groupBy("event_id", "platform").agg(
        F.min("sent_at").alias("first_sent_at"))
    fails = ledger.where(F.col("status") == FAILED).select(
        "event_id", "platform", family_of("event_type").alias("family"), "sent_at")
    nth = Window.partitionBy("event_id", "platform", "family").orderBy(F.col("sent_at").asc_nulls_last())
    spent = (fails.withColumn("_n", F.row_number().over(nth)).where(F.col("_n") == max(cfg.max_retries, 1))
             .select("event_id", "platform", "family", F.col("sent_at").alias("spent_at")))
    last = F.least("hi", utc_date("first_sent_at"), utc_date("spent_at"))  # nulls don't count
    counts = (pairs.join(first_sent, ["event_id", "platform"], "left")
              .join(spent, ["event_id", "platform", "family"], "left")
              .where(F.col("lo") <= last).select("platform", F.explode(F.sequence("lo", last)).alias("day"))
              .groupBy("day", "platform").agg(F.count(F.lit(1)).alias("pending")))
    grid = labels(spark, [(first_day + timedelta(days=i), p) for i in range(days) for p in PLATFORMS],
                  "day date, platform string")
    return zero_fill(grid.join(counts, ["day", "platform"], "left"), ["pending"]).select("day", "platform", "pending")


def delivery_state_snapshot(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Current delivery state of every (event_id, platform) in the ledger."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return state_of(src.ledger)


def held_back_report_by_day(spark: SparkSession, source_dir: str, cfg: SyncConfig | None = None) -> DataFrame:
    """Conversions held back for a missing action per day, and for how many run days in a row.

    ``newly_held`` counts those not held back on an earlier day, so a gap in the
    action names that outlasts one run stands out.
    """
    runs = spark.read.parquet(f"{source_dir.rstrip('/')}/run_history.parquet").withColumn("day", utc_date("run_at"))
    missing = ((F.col("platform") == GOOGLE) & F.col("resource_name").isNull()) | (
        (F.col("platform") == MICROSOFT) & F.col("action_name").isNull())
    kind = ["platform", "event_type"]
    held = runs.where(missing).select("day", *kind, "event_id").distinct()
    held = held.withColumn("first_day", F.min("day").over(Window.partitionBy(*kind, "event_id")))
    daily = held.groupBy("day", *kind).agg(
        F.count(F.lit(1)).alias("held_back"), F.count_if(F.col("day") == F.col("first_day")).alias("newly_held"))
    # one row per calendar day, so numbering them in one task is cheap
    days = runs.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    in_order = Window.partitionBy(*kind).orderBy("number")
    series = daily.join(days, "day").withColumn("series", F.col("number") - F.row_number().over(in_order))
    length = F.row_number().over(Window.partitionBy(*kind, "series").orderBy("number")).cast("bigint")
    return series.select("day", *kind, "held_back", "newly_held", length.alias("days_in_a_row"))
