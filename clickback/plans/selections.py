"""Which conversions, refunds and pairs still have to be sent.

Two routings exist. The *legacy* selections return one wide row per event
(with raw personal data) when either platform is pending, and route it to
every platform with an id, which resends to platforms already settled. The
*per-platform* selection works in long form, one row per (event, platform),
and excludes settled platforms one by one; the daily run uses it.

All families come out of one plan: payments are classified in one scan, the
dimensions are joined once and the ledger facts are aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from clickback.config import (
    CHAT,
    DOCUMENT,
    FAMILIES,
    GOOGLE,
    MICROSOFT,
    REFUND,
    SUBSCRIPTION_FAMILY,
    TRIAL_START,
    SyncConfig,
)
from clickback.operators.attribution import enrich_events, resolve_actions, resolve_click_ids, route_by_platform
from clickback.operators.events import EVENT_COLUMNS, conversion_events, family_of, lookback_filter
from clickback.operators.events import refund_events as refund_rows
from clickback.operators.exclusion import (
    exclude_exhausted,
    exclude_retracted,
    exhausted,
    failure_counts as failure_count_rows,
    pending_on_any_platform,
    sent_col,
    with_ledger_stats,
)
from clickback.operators.refunds import latest_sent_originals as latest_originals
from clickback.operators.refunds import match_refunds, match_refunds_one_to_one
from clickback.plans.common import labels, open_run, project, zero_fill
from clickback.schemas import CONVERSION_EVENT_COLUMNS, REFUND_MATCH_COLUMNS
from clickback.sources.tables import Sources

PAIR_COLUMNS = ["event_type", "event_id", "platform", "user_id", "click_id", "conversion_time", "conversion_value"]


def _usable(col):
    """A click id that can be sent: non-null and not the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")


# --------------------------------------------------------------------------- plans over Sources

def unsent_wide(src: Sources, cfg: SyncConfig, families=FAMILIES, use_ledger: bool = True,
                include_renewals: bool | None = None, keep_stats: bool = False) -> DataFrame:
    """The legacy selections for ``families``: wide rows with click ids and raw personal data.

    Rows are events in the lookback with at least one non-null click id ('' counts),
    multiplied by matching dimension rows. With the ledger, a row is kept when
    either platform is pending and appears once per ``sent`` ledger row of its event.
    """
    renewals = cfg.include_renewals if include_renewals is None else include_renewals
    events = conversion_events(src.trials, src.payments, families, renewals, cfg.cutoff)
    wide = resolve_click_ids(enrich_events(events, src.dim_users, src.dim_attribution, personal=True,
                                                   hot_key_rows=cfg.hot_key_rows))
    if use_ledger:
        wide = pending_on_any_platform(wide, src.ledger, cfg.max_retries)
    if keep_stats:
        return wide
    return project(wide, CONVERSION_EVENT_COLUMNS + ["family"])


def attributable_pairs(src: Sources, cfg: SyncConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events in the lookback, one row per platform with a usable click id (more with repeated dimension rows).

    ``keep`` names columns of trials and payments to carry along.
    """
    events = conversion_events(src.trials, src.payments, FAMILIES, False, cfg.cutoff, keep)
    with_ids = resolve_click_ids(enrich_events(events, src.dim_users, src.dim_attribution, personal=False,
                                                   hot_key_rows=cfg.hot_key_rows))
    return route_by_platform(with_ids, ["event_id", "event_type", "family", "user_id", "conversion_time",
                                        "conversion_value", *keep])


def pending_pairs(src: Sources, cfg: SyncConfig, ledger: DataFrame | None = None,
                  pairs: DataFrame | None = None) -> DataFrame:
    """One row per (event_type, event_id, platform) still to send, judged per platform.

    The click id must be non-null and not ''; with several dimension rows the
    least id wins. A pair is dropped when the platform has a ``sent`` row for
    the event (any type) or the event's family is out of retries there. ``pairs``
    are the attributable pairs to judge, when the caller has them.
    """
    pairs = attributable_pairs(src, cfg) if pairs is None else pairs
    joined = with_ledger_stats(pairs, src.ledger if ledger is None else ledger)
    on_google = F.col("platform") == GOOGLE
    sent_here = F.when(on_google, F.col(sent_col(GOOGLE))).otherwise(F.col(sent_col(MICROSOFT)))
    gone_here = F.when(on_google, exhausted(GOOGLE, "family", cfg.max_retries)) \
        .otherwise(exhausted(MICROSOFT, "family", cfg.max_retries))
    return (
        joined.where((sent_here == 0) & ~gone_here)
        .groupBy("event_id", "event_type", "platform")
        .agg(F.min("user_id").alias("user_id"), F.min("click_id").alias("click_id"),
             F.min("conversion_time").alias("conversion_time"),
             F.min("conversion_value").alias("conversion_value"))
        .select(*PAIR_COLUMNS)
    )


def refund_matches_all(src: Sources, ledger: DataFrame | None = None, cutoff=None,
                       hot_key_rows: int = SyncConfig.hot_key_rows) -> DataFrame:
    """Refunds (optionally only those in the lookback) paired with their originals."""
    ledger = src.ledger if ledger is None else ledger
    payments = src.payments if cutoff is None else lookback_filter(src.payments, "payment_at", cutoff)
    return match_refunds(refund_rows(payments), latest_originals(ledger), hot_key_rows)


def unsent_refund_rows(src: Sources, cfg: SyncConfig, ledger: DataFrame | None = None) -> DataFrame:
    """Refund matches in the lookback not yet retracted there and not out of retries.

    Matches take their platform from the ledger, so the exclusions are keyed
    anti joins on (event_id, platform), exact for any platform value.
    """
    ledger = src.ledger if ledger is None else ledger
    matches = refund_matches_all(src, ledger, cfg.cutoff, cfg.hot_key_rows)
    open_matches = exclude_exhausted(exclude_retracted(matches, ledger), ledger, cfg.max_retries, F.lit(REFUND))
    return project(open_matches, REFUND_MATCH_COLUMNS)


def legacy_routing(wide: DataFrame) -> DataFrame:
    """Route wide selection rows the legacy way: every non-empty id, settled or not."""
    return project(route_by_platform(wide, ["event_type", "event_id", "user_id", "conversion_time",
                                            "conversion_value", "family"]), PAIR_COLUMNS + ["family"])


# --------------------------------------------------------------------------- jobs

def _unsent(spark: SparkSession, source_dir: str, families, config: SyncConfig | None,
            include_renewals: bool | None = None) -> DataFrame:
    src, cfg = open_run(spark, source_dir, config)
    return project(unsent_wide(src, cfg, families, include_renewals=include_renewals), CONVERSION_EVENT_COLUMNS)


def unsent_trial_starts(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Trial starts in the lookback still to send to at least one platform (legacy selection)."""
    return _unsent(spark, source_dir, [TRIAL_START], config)


def unsent_subscriptions(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """First subscription payments still to send, monthly or yearly (renewals per config)."""
    return _unsent(spark, source_dir, [SUBSCRIPTION_FAMILY], config)


def unsent_subscriptions_with_renewals(spark: SparkSession, source_dir: str,
                                       config: SyncConfig | None = None) -> DataFrame:
    """As ``unsent_subscriptions`` with renewals counted as conversions."""
    return _unsent(spark, source_dir, [SUBSCRIPTION_FAMILY], config, include_renewals=True)


def unsent_document_purchases(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Document orders (plan code other than '10') still to send."""
    return _unsent(spark, source_dir, [DOCUMENT], config)


def unsent_chat_purchases(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Chat orders (plan code '10') still to send."""
    return _unsent(spark, source_dir, [CHAT], config)


def unsent_without_ledger(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every attributable conversion in the lookback when there is no ledger; no refunds."""
    src, cfg = open_run(spark, source_dir, config)
    return project(unsent_wide(src, cfg, FAMILIES, use_ledger=False, include_renewals=False),
                   CONVERSION_EVENT_COLUMNS)


def unsent_refunds(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Refunds in the lookback matched to the latest sent original, not yet retracted."""
    src, cfg = open_run(spark, source_dir, config)
    return unsent_refund_rows(src, cfg)


def all_conversion_events(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every trial and payment of the whole history classified into the five types."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return project(conversion_events(src.trials, src.payments, FAMILIES, False, None), EVENT_COLUMNS)


def refund_events(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every refund payment of the whole history with its negative value."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return refund_rows(src.payments)


def pending_pairs_per_platform(spark: SparkSession, source_dir: str,
                               config: SyncConfig | None = None) -> DataFrame:
    """Each (conversion, platform) pair still to send, settled platforms never resent."""
    src, cfg = open_run(spark, source_dir, config)
    return pending_pairs(src, cfg)


def failure_counts(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Lifetime failed attempts per (family, event_id, platform): the retry budget used."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return failure_count_rows(src.ledger).select("family", "event_id", "platform", "fail_count")


def latest_sent_originals(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per (user, platform) the newest sent non-refund conversion: what a refund retracts."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return latest_originals(src.ledger)


def exclusive_refund_matches(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every refund of the whole history with a paid conversion of its own per platform."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return match_refunds_one_to_one(refund_rows(src.payments), src.ledger, cfg.hot_key_rows)


def refund_matches(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every refund of the whole history paired with its user's latest original per platform."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return refund_matches_all(src, hot_key_rows=cfg.hot_key_rows)


def reference_routed_pairs(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """The legacy selections routed to every platform with an id, resends included, for parity checks."""
    src, cfg = open_run(spark, source_dir, config)
    return project(legacy_routing(unsent_wide(src, cfg, FAMILIES, include_renewals=False)), PAIR_COLUMNS)


def pending_counts(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per family: rows the legacy selections return and how many go to each platform."""
    src, cfg = open_run(spark, source_dir, config)
    wide = unsent_wide(src, cfg, FAMILIES, include_renewals=False).groupBy("family").agg(
        F.count(F.lit(1)).alias("found"), F.count_if(_usable("gclid")).alias("google"),
        F.count_if(_usable("msclkid")).alias("microsoft"))
    refunds = unsent_refund_rows(src, cfg).groupBy(F.lit(REFUND).alias("family")).agg(
        F.count(F.lit(1)).alias("found"), F.count_if(F.col("platform") == GOOGLE).alias("google"),
        F.count_if(F.col("platform") == MICROSOFT).alias("microsoft"))
    families = labels(spark, [(f,) for f in FAMILIES + (REFUND,)], "family string")
    counts = families.join(wide.unionByName(refunds), "family", "left")
    return zero_fill(counts, ["found", "google", "microsoft"]).select("family", "found", "google", "microsoft")


def conversion_sync_dry_run(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """What a run would send per family and platform; sends and writes nothing."""
    src, cfg = open_run(spark, source_dir, config)
    return dry_run_counts(spark, src, cfg)


def dry_run_counts(spark: SparkSession, src: Sources, cfg: SyncConfig, ledger: DataFrame | None = None) -> DataFrame:
    """Pending pairs per family and platform, and distinct pending retractions, zeros included."""
    pairs = pending_pairs(src, cfg, ledger).groupBy(family_of("event_type").alias("family"), "platform") \
        .agg(F.count(F.lit(1)).alias("pending"))
    refunds = unsent_refund_rows(src, cfg, ledger).select("event_id", "platform").distinct() \
        .groupBy(F.lit(REFUND).alias("family"), "platform").agg(F.count(F.lit(1)).alias("pending"))
    grid = labels(spark, [(f, p) for f in FAMILIES + (REFUND,) for p in (GOOGLE, MICROSOFT)],
                  "family string, platform string")
    out = grid.join(pairs.unionByName(refunds), ["family", "platform"], "left")
    return zero_fill(out, ["pending"]).select("family", "platform", "pending")


def dry_run_preview(spark: SparkSession, source_dir: str, config: SyncConfig | None = None, n: int = 3) -> DataFrame:
    """The first ``n`` pending conversions per family and platform by event id.

    A ``row_number() <= n`` filter plans as a group limit, so each task keeps
    only its own top rows per group before the shuffle.
    """
    src, cfg = open_run(spark, source_dir, config)
    pairs = pending_pairs(src, cfg).withColumn("family", family_of("event_type"))
    w = Window.partitionBy("family", "platform").orderBy("event_id", "event_type")
    return (
        pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        .select("family", "platform", F.col("rank").cast("int").alias("rank"), "event_id", "click_id",
                "conversion_value")
    )


def resolve_conversion_actions(spark: SparkSession, source_dir: str,
                               config: SyncConfig | None = None) -> DataFrame:
    """Each pending pair with its action name, Google resource id and a resolved flag."""
    src, cfg = open_run(spark, source_dir, config)
    resolved = resolve_actions(pending_pairs(src, cfg), src.action_names, src.action_catalog)
    return resolved.select("event_type", "event_id", "platform", "action_name", "resource_name", "resolved")


def unresolved_action_report(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Pending conversions held back because their action cannot be resolved, by reason."""
    rows = resolve_conversion_actions(spark, source_dir, config).where(~F.col("resolved"))
    reason = F.when(F.col("action_name").isNull(), F.lit("no_action_name")).otherwise(F.lit("no_catalog_entry"))
    return rows.groupBy("platform", "event_type", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def resend_to_settled_audit(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Selected events the legacy routing would send again to an already settled platform."""
    src, cfg = open_run(spark, source_dir, config)
    wide = unsent_wide(src, cfg, FAMILIES, include_renewals=False, keep_stats=True)
    routed = route_by_platform(wide, ["event_type", "event_id", "family", *[c for c in wide.columns
                                                                           if c.startswith(("sent_", "fail_"))]])
    on_google = F.col("platform") == GOOGLE
    sent_here = F.when(on_google, F.col(sent_col(GOOGLE))).otherwise(F.col(sent_col(MICROSOFT)))
    gone_here = F.when(on_google, exhausted(GOOGLE, "family", cfg.max_retries)) \
        .otherwise(exhausted(MICROSOFT, "family", cfg.max_retries))
    reason = F.when(sent_here > 0, F.lit("sent")).when(gone_here, F.lit("exhausted"))
    return (
        routed.select("event_type", "event_id", "platform", reason.alias("reason"))
        .where(F.col("reason").isNotNull()).distinct()
    )


def empty_click_id_stuck_events(spark: SparkSession, source_dir: str,
                                config: SyncConfig | None = None) -> DataFrame:
    """Lookback events whose conversion click id is '' and so hides a usable first-touch id."""
    src, cfg = open_run(spark, source_dir, config)
    events = conversion_events(src.trials, src.payments, FAMILIES, False, cfg.cutoff)
    wide = resolve_click_ids(enrich_events(events, src.dim_users, src.dim_attribution, personal=False,
                                                   hot_key_rows=cfg.hot_key_rows))
    per_platform = F.array(
        F.struct(F.lit(GOOGLE).alias("platform"), (F.col("conversion_gclid") == "").alias("stuck"),
                 _usable("first_touch_gclid").alias("first_touch")),
        F.struct(F.lit(MICROSOFT).alias("platform"), (F.col("conversion_msclkid") == "").alias("stuck"),
                 _usable("first_touch_msclkid").alias("first_touch")),
    )
    flat = wide.select("event_type", "event_id", F.inline(per_platform))
    grouped = flat.groupBy("event_type", "event_id", "platform").agg(
        F.max(F.coalesce("stuck", F.lit(False))).alias("stuck"),
        F.max(F.coalesce("first_touch", F.lit(False))).alias("has_first_touch"))
    return grouped.where("stuck").select("event_type", "event_id", "platform", "has_first_touch")


def click_id_coverage(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per conversion type: events with a usable click id per platform, and where it comes from."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    events = conversion_events(src.trials, src.payments, FAMILIES, False, None)
    wide = enrich_events(events.select("event_id", "event_type", "user_id"), src.dim_users, src.dim_attribution,
                         personal=False, hot_key_rows=cfg.hot_key_rows)
    gclid = F.coalesce("conversion_gclid", "first_touch_gclid")
    msclkid = F.coalesce("conversion_msclkid", "first_touch_msclkid")
    per_event = wide.groupBy("event_type", "event_id").agg(
        F.max(F.coalesce(_usable(gclid), F.lit(False))).alias("g"),
        F.max(F.col("conversion_gclid").isNotNull()).alias("gc"),
        F.max(F.coalesce(_usable(msclkid), F.lit(False))).alias("m"),
        F.max(F.col("conversion_msclkid").isNotNull()).alias("mc"),
    )
    return per_event.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("g").alias("with_gclid"),
        F.count_if("gc").alias("from_conversion_gclid"),
        F.count_if("m").alias("with_msclkid"),
        F.count_if("mc").alias("from_conversion_msclkid"),
        F.count_if(F.col("g") | F.col("m")).alias("with_any"),
    )
