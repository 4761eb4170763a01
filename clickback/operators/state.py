"""Collapse the append-only ledger into a delivery state per (event_id, platform).

The state is a set of mergeable aggregates: counts add up, first and last
times take min and max, and the last status is chosen by an ordering key
kept in the state. Merging the state of older rows with the aggregate of
newer rows therefore equals the state over all rows, which is what lets a
stored state be updated one day at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.config import FAILED, RETRACTED, SENT
from clickback.schemas import LEDGER_COLUMNS

STATE_COLUMNS = ["event_id", "platform", "last_status", "attempts", "failures", "sent_rows", "first_sent_at",
                 "last_sent_at"]
_MAX_LONG = 9_223_372_036_854_775_807


def _status_rank(status) -> F.Column:
    """Preference among rows sent at the same time: sent, retracted, failed, then others."""
    return (F.when(status == SENT, F.lit(3)).when(status == RETRACTED, F.lit(2))
            .when(status == FAILED, F.lit(1)).otherwise(F.lit(0)))


def _order_key(sent_at, status) -> F.Column:
    """Smaller is better: latest time first (null last), preferred status, least text."""
    return F.struct(
        F.coalesce(-F.unix_micros(sent_at), F.lit(_MAX_LONG)).alias("t"),
        (-_status_rank(status)).alias("r"),
        status.alias("s"),
    )


def state_of(ledger: DataFrame) -> DataFrame:
    """State per (event_id, platform) over ``ledger``; exact repeated rows count once."""
    rows = ledger.select(*LEDGER_COLUMNS).distinct()
    best = F.min(_order_key(F.col("sent_at"), F.col("status"))).alias("_best")
    return (
        rows.groupBy("event_id", "platform")
        .agg(best,
             F.count(F.lit(1)).alias("attempts"),
             F.count_if(F.col("status") == FAILED).alias("failures"),
             F.count_if(F.col("status").isin(SENT, RETRACTED)).alias("sent_rows"),
             F.min("sent_at").alias("first_sent_at"),
             F.max("sent_at").alias("last_sent_at"))
        .select("event_id", "platform", F.col("_best.s").alias("last_status"), "attempts", "failures",
                "sent_rows", "first_sent_at", "last_sent_at")
    )


def merge_states(prior: DataFrame, update: DataFrame) -> DataFrame:
    """Combine two states of disjoint row sets; keys present in one side keep that side's row."""
    p = prior.select(*[F.col(c).alias(f"p_{c}") if c not in ("event_id", "platform") else F.col(c)
                       for c in STATE_COLUMNS])
    u = update.select(*[F.col(c).alias(f"u_{c}") if c not in ("event_id", "platform") else F.col(c)
                        for c in STATE_COLUMNS])
    j = p.join(u, ["event_id", "platform"], "full_outer")
    p_key = _order_key(F.col("p_last_sent_at"), F.col("p_last_status"))
    u_key = _order_key(F.col("u_last_sent_at"), F.col("u_last_status"))
    only_p, only_u = F.col("u_attempts").isNull(), F.col("p_attempts").isNull()
    pick_u = only_p.__invert__() & (only_u | (u_key < p_key))

    def add(c: str) -> F.Column:
        return (F.coalesce(F.col(f"p_{c}"), F.lit(0)) + F.coalesce(F.col(f"u_{c}"), F.lit(0))).cast("bigint")

    return j.select(
        "event_id", "platform",
        F.when(pick_u, F.col("u_last_status")).otherwise(F.col("p_last_status")).alias("last_status"),
        add("attempts").alias("attempts"), add("failures").alias("failures"), add("sent_rows").alias("sent_rows"),
        F.least("p_first_sent_at", "u_first_sent_at").alias("first_sent_at"),
        F.greatest("p_last_sent_at", "u_last_sent_at").alias("last_sent_at"),
    )
