"""Platform payloads for queued outbox rows.

Payload columns are flat, typed columns (easy to test and to compare); the
request JSON is built from them by ``request_json``. Personal data is joined
from ``dim_users`` at build time only and never stored in the outbox or the
ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.config import CONVERSION, GOOGLE, MICROSOFT, RETRACTION, SyncConfig
from clickback.functions.identity import hash_email, user_identifiers
from clickback.functions.times import epoch_seconds, google_time
from clickback.operators.joins import broadcast_if_small
from clickback.schemas import PERSONAL_COLUMNS

GOOGLE_CONVERSION_COLUMNS = ["order_id", "conversion_action", "gclid", "conversion_date_time", "conversion_value",
                             "currency_code", "ad_user_data", "ad_personalization", "user_identifiers"]
GOOGLE_RETRACTION_COLUMNS = ["event_id", "conversion_action", "adjustment_type", "order_id", "adjustment_date_time"]
MICROSOFT_COLUMNS = ["event_id", "event_type", "event_name", "event_time", "ad_storage_consent", "msclkid", "em",
                     "value", "currency", "transaction_id"]


def _queued(outbox: DataFrame, platform: str, kind: str) -> DataFrame:
    return outbox.where((F.col("platform") == platform) & (F.col("kind") == kind))


def catalog_resources(catalog: DataFrame) -> DataFrame:
    """One resource per action name: the least in binary order."""
    return catalog.groupBy(F.col("name").alias("conversion_action")).agg(
        F.min("resource_name").alias("resource_name"))


def _one_per_user(users: DataFrame) -> DataFrame:
    """Of each user that has several rows the one with the least email hash, then the least personal data."""
    email = hash_email("email")
    least = users.groupBy("user_id").agg(
        F.min(F.struct(email.isNull().alias("no_email"), email.alias("email_hash"), *PERSONAL_COLUMNS)).alias("u"))
    return least.select("user_id", *[F.col(f"u.{c}").alias(c) for c in PERSONAL_COLUMNS])


def _with_users(rows: DataFrame, users: DataFrame, enhanced: bool, once: bool) -> DataFrame:
    if enhanced and once:
        users = _one_per_user(users)
    if not enhanced:
        nulls = [F.lit(None).cast("string").alias(c) for c in PERSONAL_COLUMNS]
        return rows.select("*", *nulls)
    return rows.join(users.select("user_id", *PERSONAL_COLUMNS), "user_id", "left")


def google_conversions(outbox: DataFrame, catalog: DataFrame, users: DataFrame,
                       cfg: SyncConfig | None = None, keep_position: bool = False) -> DataFrame:
    """Google click-conversion payloads; rows whose action has no resource are left out.

    Each matching ``dim_users`` row gives one payload (none gives empty identifiers).
    With ``keep_position`` every outbox row gives exactly one payload, so that an
    answer's index names the right row; the platform rejects one without an action.
    """
    cfg = cfg or SyncConfig()
    rows = _queued(outbox, GOOGLE, CONVERSION).join(broadcast_if_small(catalog_resources(catalog)),
                                                     "conversion_action", "left" if keep_position else "inner")
    rows = _with_users(rows, users, cfg.enhanced, keep_position)
    ids = user_identifiers(*PERSONAL_COLUMNS) if cfg.enhanced else F.array().cast(
        "array<struct<user_identifier_source:string,hashed_email:string,address_info:struct<"
        "hashed_first_name:string,hashed_last_name:string,city:string,state:string,country_code:string,"
        "postal_code:string>>>")
    position = ["platform", "kind", "batch_id", "batch_index", "event_id"] if keep_position else []
    return rows.select(
        *position,
        F.col("event_id").alias("order_id"),
        F.col("resource_name").alias("conversion_action"),
        F.col("click_id").alias("gclid"),
        google_time("conversion_time").alias("conversion_date_time"),
        F.col("conversion_value"),
        F.lit(cfg.currency).alias("currency_code"),
        F.lit(cfg.consent).alias("ad_user_data"),
        F.lit(cfg.consent).alias("ad_personalization"),
        ids.alias("user_identifiers"),
    )


def google_retractions(outbox: DataFrame, catalog: DataFrame, keep_position: bool = False) -> DataFrame:
    """Google retraction adjustments: the original's action and order id at the refund time."""
    rows = _queued(outbox, GOOGLE, RETRACTION).join(broadcast_if_small(catalog_resources(catalog)),
                                                     "conversion_action", "left" if keep_position else "inner")
    position = ["platform", "kind", "batch_id", "batch_index"] if keep_position else []
    return rows.select(
        *position,
        F.col("event_id"),
        F.col("resource_name").alias("conversion_action"),
        F.lit("RETRACTION").alias("adjustment_type"),
        F.col("original_event_id").alias("order_id"),
        google_time("conversion_time").alias("adjustment_date_time"),
    )


def microsoft_conversions(outbox: DataFrame, users: DataFrame, cfg: SyncConfig | None = None,
                          keep_position: bool = False) -> DataFrame:
    """Microsoft custom events for conversions: goal name, epoch time, click id, hashed email."""
    cfg = cfg or SyncConfig()
    rows = _queued(outbox, MICROSOFT, CONVERSION)
    if cfg.enhanced:
        people = _one_per_user(users.select("user_id", *PERSONAL_COLUMNS)) if keep_position else users
        rows = rows.join(people.select("user_id", "email"), "user_id", "left")
        em = hash_email("email")
    else:
        em = F.lit(None).cast("string")
    position = ["platform", "kind", "batch_id", "batch_index"] if keep_position else []
    return rows.select(
        *position,
        F.col("event_id"),
        F.lit("custom").alias("event_type"),
        F.col("conversion_action").alias("event_name"),
        epoch_seconds("conversion_time").alias("event_time"),
        F.lit(cfg.microsoft_consent).alias("ad_storage_consent"),
        F.nullif(F.col("click_id"), F.lit("")).alias("msclkid"),
        em.alias("em"),
        F.col("conversion_value").alias("value"),
        F.lit(cfg.currency).alias("currency"),
        F.lit(None).cast("string").alias("transaction_id"),
    )


def microsoft_retractions(outbox: DataFrame, cfg: SyncConfig | None = None, keep_position: bool = False) -> DataFrame:
    """Microsoft retractions: a zero-value event under the refund's id, ``retract_<id>`` transaction."""
    cfg = cfg or SyncConfig()
    rows = _queued(outbox, MICROSOFT, RETRACTION)
    position = ["platform", "kind", "batch_id", "batch_index"] if keep_position else []
    return rows.select(
        *position,
        F.col("event_id"),
        F.lit("custom").alias("event_type"),
        F.col("conversion_action").alias("event_name"),
        epoch_seconds("conversion_time").alias("event_time"),
        F.lit(cfg.microsoft_consent).alias("ad_storage_consent"),
        F.nullif(F.col("click_id"), F.lit("")).alias("msclkid"),
        F.lit(None).cast("string").alias("em"),
        F.lit(0.0).alias("value"),
        F.lit(cfg.currency).alias("currency"),
        F.concat(F.lit("retract_"), F.col("event_id")).alias("transaction_id"),
    )


def google_conversion_json(payloads: DataFrame) -> DataFrame:
    """Adds ``payload``: the JSON of one Google click conversion."""
    body = F.struct(
        "conversion_action", "gclid", "conversion_date_time", "conversion_value", "currency_code", "order_id",
        F.struct(F.col("ad_user_data"), F.col("ad_personalization")).alias("consent"),
        "user_identifiers",
    )
    return payloads.withColumn("payload", F.to_json(body))


def google_retraction_json(payloads: DataFrame) -> DataFrame:
    """Adds ``payload``: the JSON of one Google conversion adjustment."""
    body = F.struct("conversion_action", "adjustment_type", "order_id", "adjustment_date_time")
    return payloads.withColumn("payload", F.to_json(body))


def microsoft_json(payloads: DataFrame) -> DataFrame:
    """Adds ``payload``: the JSON of one Microsoft event; null fields become absent keys."""
    body = F.struct(
        F.col("event_type").alias("eventType"),
        F.col("event_id").alias("eventId"),
        F.col("event_name").alias("eventName"),
        F.col("event_time").alias("eventTime"),
        F.col("ad_storage_consent").alias("adStorageConsent"),
        F.struct(F.col("msclkid"), F.col("em")).alias("userData"),
        F.struct(F.col("value"), F.col("currency"), F.col("transaction_id").alias("transactionId"))
        .alias("customData"),
    )
    return payloads.withColumn("payload", F.to_json(body))
