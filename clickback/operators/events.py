"""Classify trials and payments into conversion events.

Payments are classified by one ``CASE`` chain in a single scan, so every
family a run needs comes out of one pass over the largest table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickback.config import (
    CHAT,
    DOCUMENT,
    FAMILIES,
    MONTHLY,
    REFUND,
    SUBSCRIPTION_FAMILY,
    TRIAL_START,
    YEARLY,
)

EVENT_COLUMNS = ["event_id", "event_type", "user_id", "conversion_time", "conversion_value"]


def family_of(event_type: Column | str) -> Column:
    """The retry family of an event type: monthly and yearly plans share one."""
    et = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.when(et.isin(MONTHLY, YEARLY), F.lit(SUBSCRIPTION_FAMILY)).otherwise(et)


def lookback_filter(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Keep rows with ``time_col >= cutoff`` (inclusive, no upper bound; null times drop)."""
    return df.where(F.col(time_col) >= F.lit(cutoff))


def trial_start_events(trials: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every trial is a ``trial_start`` worth 0.0 at its start time; ``keep`` names further columns to carry along."""
    return trials.select(
        F.col("event_id"),
        F.lit(TRIAL_START).alias("event_type"),
        F.col("user_id"),
        F.col("trial_started_at").alias("conversion_time"),
        F.lit(0.0).alias("conversion_value"),
        *keep,
    )


def payment_event_type(include_renewals: bool = False) -> Column:
    """Conversion type of a payments row, null when it is no conversion.

    Subscriptions: source 'subscription', status 'completed', amount > 0 and
    type 'initial_subscription' (and 'renewal' on request); 'annual' billing
    is yearly, anything else (null too) monthly. Orders: type and source
    'order', 'completed', amount > 0; plan code '10' is a chat purchase,
    anything else (null too) a document purchase. All comparisons are exact.
    """
    sub_types = ["initial_subscription", "renewal"] if include_renewals else ["initial_subscription"]
    completed = (F.col("payment_status") == "completed") & (F.col("amount") > 0)
    is_sub = completed & (F.col("payment_source") == "subscription") & F.col("payment_type").isin(*sub_types)
    is_order = completed & (F.col("payment_type") == "order") & (F.col("payment_source") == "order")
    yearly = F.col("billing_frequency") == "annual"
    chat = F.col("plan_code") == "10"
    return (
        F.when(is_sub & yearly, F.lit(YEARLY))
        .when(is_sub, F.lit(MONTHLY))
        .when(is_order & chat, F.lit(CHAT))
        .when(is_order, F.lit(DOCUMENT))
    )


def payment_events(payments: DataFrame, include_renewals: bool = False,
                   event_types: Iterable[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Payments classified into conversion events (refunds and others drop); ``keep`` names further columns."""
    classified = payments.select(
        F.col("payment_id").alias("event_id"),
        payment_event_type(include_renewals).alias("event_type"),
        F.col("user_id"),
        F.col("payment_at").alias("conversion_time"),
        F.col("amount").alias("conversion_value"),
        *keep,
    )
    wanted = list(event_types) if event_types is not None else None
    if wanted is not None:
        return classified.where(F.col("event_type").isin(*wanted))
    return classified.where(F.col("event_type").isNotNull())


def subscription_events(payments: DataFrame, include_renewals: bool = False) -> DataFrame:
    return payment_events(payments, include_renewals, [MONTHLY, YEARLY])


def document_purchase_events(payments: DataFrame) -> DataFrame:
    return payment_events(payments, False, [DOCUMENT])


def chat_purchase_events(payments: DataFrame) -> DataFrame:
    return payment_events(payments, False, [CHAT])


def refund_events(payments: DataFrame) -> DataFrame:
    """Refund payments: type 'refund' or 'order_refund' with a negative amount.

    Any status or source; the value stays negative.
    """
    return payments.where(
        F.col("payment_type").isin("refund", "order_refund") & (F.col("amount") < 0)
    ).select(
        F.col("payment_id").alias("event_id"),
        F.lit(REFUND).alias("event_type"),
        F.col("user_id"),
        F.col("payment_at").alias("conversion_time"),
        F.col("amount").alias("conversion_value"),
    )


_FAMILY_TYPES = {
    TRIAL_START: [TRIAL_START],
    SUBSCRIPTION_FAMILY: [MONTHLY, YEARLY],
    DOCUMENT: [DOCUMENT],
    CHAT: [CHAT],
}


def conversion_events(trials: DataFrame, payments: DataFrame, families: Iterable[str] = FAMILIES,
                      include_renewals: bool = False, cutoff: datetime | None = None,
                      keep: Iterable[str] = ()) -> DataFrame:
    """The requested families as one table with a ``family`` column, repeats kept.

    With ``cutoff`` the lookback filter is applied to each source scan, where
    Parquet can use it to skip row groups. ``keep`` names columns of both tables
    to carry along.
    """
    families = list(families)
    parts = []
    if TRIAL_START in families:
        t = trials if cutoff is None else lookback_filter(trials, "trial_started_at", cutoff)
        parts.append(trial_start_events(t, keep))
    payment_types = [et for fam in families if fam != TRIAL_START for et in _FAMILY_TYPES[fam]]
    if payment_types:
        p = payments if cutoff is None else lookback_filter(payments, "payment_at", cutoff)
        parts.append(payment_events(p, include_renewals, payment_types, keep))
    if not parts:
        raise ValueError("no families requested")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("family", family_of("event_type"))
