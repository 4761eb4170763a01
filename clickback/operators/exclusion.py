"""What the delivery ledger says about events: sent, retracted, out of retries.

The ledger is append-only and large. Every selection needs the same few
facts per event, so they are computed by one grouped aggregation keyed by
``event_id`` (partial aggregation runs map-side, and an event has only a
handful of ledger rows, so no key is hot) and joined to the events once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickback.config import (
    CHAT,
    DOCUMENT,
    FAILED,
    GOOGLE,
    MICROSOFT,
    REFUND,
    RETRACTED,
    SENT,
    SUBSCRIPTION_FAMILY,
    TRIAL_START,
)
from clickback.operators.events import family_of

STAT_FAMILIES = (TRIAL_START, SUBSCRIPTION_FAMILY, DOCUMENT, CHAT, REFUND)
_PLATFORM_TAG = {GOOGLE: "g", MICROSOFT: "m"}


def failure_counts(ledger: DataFrame) -> DataFrame:
    """Lifetime failed attempts per (family, event_id, platform), all history.

    Monthly and yearly plans are one family; other event types are their own.
    Exact repeated rows each count.
    """
    return (
        ledger.where(F.col("status") == FAILED)
        .groupBy(family_of("event_type").alias("family"), "event_id", "platform")
        .agg(F.count(F.lit(1)).alias("fail_count"))
    )


def fail_col(platform: str, family: str) -> str:
    return f"fail_{_PLATFORM_TAG[platform]}_{family}"


def sent_col(platform: str) -> str:
    return f"sent_{_PLATFORM_TAG[platform]}"


def settled_col(platform: str) -> str:
    return f"settled_{_PLATFORM_TAG[platform]}"


def ledger_event_stats(ledger: DataFrame) -> DataFrame:
    """Per ``event_id``: sent rows, sent-or-retracted rows and failures per family, per platform."""
    fam = family_of("event_type")
    status, platform = F.col("status"), F.col("platform")
    aggs = []
    for p in (GOOGLE, MICROSOFT):
        on_p = platform == p
        aggs.append(F.count_if(on_p & (status == SENT)).alias(sent_col(p)))
        aggs.append(F.count_if(on_p & status.isin(SENT, RETRACTED)).alias(settled_col(p)))
        for f in STAT_FAMILIES:
            aggs.append(F.count_if(on_p & (status == FAILED) & (fam == f)).alias(fail_col(p, f)))
    return (
        ledger.where(platform.isin(GOOGLE, MICROSOFT) & status.isin(SENT, RETRACTED, FAILED))
        .groupBy("event_id")
        .agg(*aggs)
    )


def with_ledger_stats(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Left-join the per-event ledger facts; events without ledger rows get zeros."""
    stats = ledger_event_stats(ledger)
    joined = events.join(stats, "event_id", "left")
    return joined.fillna(0, subset=[c for c in stats.columns if c != "event_id"])


def failures_for(platform: str, family: Column | str) -> Column:
    """This platform's failure count within the row's family."""
    fam = F.col(family) if isinstance(family, str) else family
    expr = F.lit(0).cast("bigint")
    for f in STAT_FAMILIES:
        expr = F.when(fam == f, F.col(fail_col(platform, f))).otherwise(expr)
    return expr


def exhausted(platform: str, family: Column | str, max_retries: int) -> Column:
    """Out of retries: at least one failure and at least ``max_retries`` of them.

    A budget of 0 therefore acts like 1: only pairs with a failure are counted.
    """
    n = failures_for(platform, family)
    return (n > 0) & (n >= max_retries)


def pending_on(platform: str, click_col: str, family: Column | str, max_retries: int) -> Column:
    """Platform still pending: id present (even ''), never sent there, retries left."""
    return (
        F.col(click_col).isNotNull()
        & (F.col(sent_col(platform)) == 0)
        & ~exhausted(platform, family, max_retries)
    )


def pending_on_any_platform(events: DataFrame, ledger: DataFrame, max_retries: int) -> DataFrame:
    """Keep a wide event row if either platform is pending, as the selections do.

    The pending test is an OR over platforms, and each kept row appears once
    per ``sent`` ledger row of its event (at least once), because the sent
    rows are joined without deduplication.
    """
    joined = with_ledger_stats(events, ledger)
    keep = (pending_on(GOOGLE, "gclid", "family", max_retries)
            | pending_on(MICROSOFT, "msclkid", "family", max_retries))
    copies = F.greatest(F.lit(1), F.col(sent_col(GOOGLE)) + F.col(sent_col(MICROSOFT)))
    return (
        joined.where(keep)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
        .drop("_copy")
    )


def exclude_sent(pairs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop (event_id, platform) pairs with a ``sent`` ledger row of any type and age."""
    sent = ledger.where(F.col("status") == SENT).select("event_id", "platform")
    return pairs.join(sent, ["event_id", "platform"], "left_anti")


def exclude_exhausted(pairs: DataFrame, ledger: DataFrame, max_retries: int,
                      family: Column | str | None = None) -> DataFrame:
    """Drop pairs whose family used up its retry budget on that platform.

    ``family`` is the pairs' family column (default: derived from ``event_type``).
    """
    fam = family_of("event_type") if family is None else (F.col(family) if isinstance(family, str) else family)
    gone = failure_counts(ledger).where((F.col("fail_count") > 0) & (F.col("fail_count") >= max_retries)) \
        .select("family", "event_id", "platform")
    return pairs.withColumn("family", fam).join(gone, ["family", "event_id", "platform"], "left_anti")


def exclude_retracted(matches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop refund matches whose refund already has a ``sent`` or ``retracted`` row on that platform."""
    done = ledger.where(F.col("status").isin(SENT, RETRACTED)).select("event_id", "platform")
    return matches.join(done, ["event_id", "platform"], "left_anti")
