"""Jobs that shape, batch and reconcile deliveries, and the identity columns they send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickback.config import CONVERSION, REFUND, RETRACTION, SyncConfig
from clickback.functions.identity import country_code, hash_email, hash_name, user_identifiers
from clickback.functions.text import clean, truncate
from clickback.functions.times import epoch_seconds, google_time
from clickback.operators import outcomes as oc
from clickback.operators.attribution import route_refunds
from clickback.operators import payloads as pl
from clickback.operators.batching import assign_batches, outbox_requests
from clickback.operators.delivery import google_requests
from clickback.plans.common import open_run
from clickback.plans.selections import pending_pairs, unsent_refund_rows
from clickback.schemas import OUTCOME_COLUMNS, PERSONAL_COLUMNS
from clickback.session import new_work_dir
from clickback.sources.tables import Sources


# --------------------------------------------------------------------------- identity

def hashed_user_emails(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every user's normalized, SHA-256 hashed email (null when unusable)."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return src.dim_users.select("user_id", hash_email("email").alias("email_sha256"))


def hashed_user_names(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every user's normalized, SHA-256 hashed first and last name."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return src.dim_users.select("user_id", hash_name("first_name").alias("first_name_sha256"),
                                hash_name("last_name").alias("last_name_sha256"))


def normalized_user_addresses(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every user's address parts cleaned as they are sent (unhashed)."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return src.dim_users.select("user_id", clean("city").alias("city"), clean("state").alias("state"),
                                country_code("country").alias("country_code"),
                                clean("zip_code").alias("postal_code"))


def google_user_identifiers(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every user's first-party identifiers: hashed email, then hashed names with the address."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return src.dim_users.select("user_id", user_identifiers(*PERSONAL_COLUMNS).alias("identifiers"))


def platform_event_times(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Every payment time in both platforms' formats (UTC text and epoch seconds)."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return src.payments.select("payment_id", google_time("payment_at").alias("google_time"),
                               epoch_seconds("payment_at").alias("microsoft_epoch"))


# --------------------------------------------------------------------------- payloads

def google_conversion_payloads(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Upload payloads of the queued Google conversions."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return pl.google_conversions(src.outbox, src.action_catalog, src.dim_users, cfg)


def google_retraction_payloads(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Adjustment payloads of the queued Google retractions."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return pl.google_retractions(src.outbox, src.action_catalog)


def microsoft_conversion_payloads(spark: SparkSession, source_dir: str,
                                  config: SyncConfig | None = None) -> DataFrame:
    """Event payloads of the queued Microsoft conversions."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return pl.microsoft_conversions(src.outbox, src.dim_users, cfg)


def microsoft_retraction_payloads(spark: SparkSession, source_dir: str,
                                  config: SyncConfig | None = None) -> DataFrame:
    """Zero-value event payloads of the queued Microsoft retractions."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return pl.microsoft_retractions(src.outbox, cfg)


def delivery_requests(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """One request per outbox batch: ordered event ids, size, partial-failure flags, cap check."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return outbox_requests(src.outbox, cfg)


def google_upload_requests(spark: SparkSession, source_dir: str, config: SyncConfig | None = None,
                           customer_id: str = "1234567890") -> DataFrame:
    """Write the whole Google request of each outbox batch below the shared folder; returns their operations.

    The default customer id is a placeholder.
    """
    src, cfg = open_run(spark, source_dir, config, clock=False)
    location = new_work_dir(spark, "google-requests")
    google_requests(src.outbox, src.action_catalog, src.dim_users, cfg, customer_id).write.parquet(location)
    return spark.read.parquet(location).drop("request")


# --------------------------------------------------------------------------- batching

def queued_rows(src: Sources, cfg: SyncConfig, ledger: DataFrame | None = None,
                kinds: tuple[str, ...] = (CONVERSION, RETRACTION), pairs: DataFrame | None = None) -> DataFrame:
    """Pending conversions (kind 'conversion') and pending retractions (kind 'retraction').

    Only the requested ``kinds`` are planned. With ``routing='legacy'``
    conversions are the legacy selections routed to every platform with an id
    (settled platforms included), one row per pair. ``pairs`` are the attributable
    pairs, when the caller has them; the legacy selections don't use them.
    """
    parts = []
    if CONVERSION in kinds:
        parts.append(_queued_conversions(src, cfg, ledger, pairs))
    if RETRACTION in kinds:
        parts.append(_queued_retractions(src, cfg, ledger))
    if not parts:
        raise ValueError(f"no known kinds in {kinds}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _queued_conversions(src: Sources, cfg: SyncConfig, ledger: DataFrame | None, pairs: DataFrame | None) -> DataFrame:
    if cfg.routing == "legacy":
        from clickback.plans.selections import PAIR_COLUMNS, legacy_routing, unsent_wide

        wide = unsent_wide(src if ledger is None else src.with_ledger(ledger), cfg)
        pairs = legacy_routing(wide).groupBy("event_type", "event_id", "platform").agg(
            *[F.min(c).alias(c) for c in PAIR_COLUMNS[3:]])
    else:
        pairs = pending_pairs(src, cfg, ledger, pairs)
    return pairs.select(
        "platform", F.lit(CONVERSION).alias("kind"), "event_type", "event_id", "user_id", "click_id",
        "conversion_time", "conversion_value", F.lit(None).cast("string").alias("original_event_id"),
        F.lit(None).cast("string").alias("original_conversion_action"))


def _queued_retractions(src: Sources, cfg: SyncConfig, ledger: DataFrame | None) -> DataFrame:
    refunds = route_refunds(unsent_refund_rows(src, cfg, ledger)).groupBy("event_id", "platform").agg(
        F.min_by(F.struct("user_id", "click_id", "conversion_time", "conversion_value", "original_event_id",
                          "original_conversion_action"),
                 F.struct("conversion_time", "original_event_id")).alias("r"))
    return refunds.select(
        "platform", F.lit(RETRACTION).alias("kind"), F.lit(REFUND).alias("event_type"), "event_id",
        "r.user_id", "r.click_id", "r.conversion_time", "r.conversion_value", "r.original_event_id",
        "r.original_conversion_action")


def assign_delivery_batches(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Pending conversions and retractions cut into capped batches with positions."""
    src, cfg = open_run(spark, source_dir, config)
    rows = queued_rows(src, cfg).select("platform", "kind", "event_type", "event_id")
    return assign_batches(rows, cfg).select("platform", "kind", "event_type", "event_id", "batch_number",
                                            "batch_index")


# --------------------------------------------------------------------------- reconciliation

def google_delivery_outcomes(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """One success or failure per answered Google outbox row."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return oc.google_outcomes(src.outbox, src.responses, OUTCOME_COLUMNS[:5])


def microsoft_delivery_outcomes(spark: SparkSession, source_dir: str,
                                config: SyncConfig | None = None) -> DataFrame:
    """One success or failure per answered Microsoft outbox row."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return oc.microsoft_outcomes(src.outbox, src.responses, cfg, OUTCOME_COLUMNS[:5])


def conversion_ledger_rows(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Ledger rows recording each answered conversion; no personal data."""
    src, cfg = open_run(spark, source_dir, config)
    return oc.outcome_ledger_rows(src.outbox, src.responses, cfg, CONVERSION)


def retraction_ledger_rows(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Ledger rows recording each answered retraction under the refund's id."""
    src, cfg = open_run(spark, source_dir, config)
    return oc.outcome_ledger_rows(src.outbox, src.responses, cfg, RETRACTION)


def truncate_ledger_messages(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Ledger texts capped at their limits, cut text marked with three dots."""
    src, cfg = open_run(spark, source_dir, config, clock=False)
    return src.ledger.select("event_id", "platform", "status", "sent_at",
                             truncate("api_response", cfg.api_response_limit).alias("api_response"),
                             truncate("error_message", cfg.error_message_limit).alias("error_message"))


def interrupted_batches_to_resend(spark: SparkSession, source_dir: str,
                                  config: SyncConfig | None = None) -> DataFrame:
    """Outbox batches of a stopped run that never got a stored answer."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    key = ["platform", "kind", "batch_id"]
    answered = src.responses.select(*key).distinct()
    return (
        src.outbox.join(answered, key, "left_anti")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.min(F.when(F.col("batch_index") == 0, F.col("event_id"))).alias("first_event_id"))
    )


def response_error_breakdown(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """The last run's answers by platform, kind, HTTP status and error kind, with rows covered."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    key = ["platform", "kind", "batch_id"]
    sizes = src.outbox.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    latest = oc.latest_responses(src.responses).join(sizes, key, "left")
    return latest.groupBy("platform", "kind", "http_status", "error_kind").agg(
        F.count(F.lit(1)).alias("batches"), F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_covered"))
