"""Replays of daily runs judge only what can be pending and still record what whole runs would."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from clickback.config import SyncConfig, utc
from clickback.plans import selections
from clickback.plans.delivery import queued_rows
from clickback.plans.maintenance import replay_runs
from clickback.schemas import LEDGER
from clickback.sources.tables import load_sources

from helpers import normalized, write_tables

COLUMNS = ["event_type", "event_id", "platform", "sent_at", "status", "user_id", "click_id", "original_event_id"]


def whole_runs(spark, src, cfg, times, accepted):
    """Every run over all facts and the whole ledger."""
    ledger = spark.createDataFrame([], LEDGER)
    for time in times:
        loaded = F.col("ingested_at") < F.lit(time)
        view = src.with_frames(trials=src.trials.where(loaded), payments=src.payments.where(loaded))
        for kind, success in (("conversion", "sent"), ("retraction", "retracted")):
            queued = queued_rows(view, SyncConfig(as_of=time), ledger, (kind,))
            status = F.when(accepted, success).otherwise("failed")
            new = queued.withColumn("status", status).withColumn("sent_at", F.lit(time))
            rows = new.select(*[(F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER])
            ledger = spark.createDataFrame(ledger.collect() + rows.collect(), LEDGER)
    return ledger


def test_replay_attaches_click_ids_once_and_records_what_whole_runs_would(spark, scratch, monkeypatch):
    def day(n):
        return utc(2025, 12, n, 5)

    def order(key, user, at, loaded, amount=5.0, kind="order"):
        return (key, user, day(at), amount, kind, "order", "completed", None, None, day(loaded))

    # made-up facts: late copies, ids shared by a trial and a payment, refunds before and after their original
    write_tables(spark, scratch, {
        "trials": [("t1", "a", day(1), day(1)), ("t1", "a", day(1), day(3)), ("x", "b", day(1), day(1)), ("t3", "bad", day(1), day(1)),
                   ("t3", "bad", day(1), day(2)), ("y", "a", day(2), day(2))],
        "payments": [order("x", "c", 2, 2), order("p1", "c", 3, 3), order("p2", "bad", 2, 2), order("y", "b", 3, 3, -1.0, "refund"),
                     order("r1", "c", 1, 1, -5.0, "order_refund"), order("r2", "a", 2, 2, -5.0, "refund"),
                     order("r3", "b", 3, 3, -5.0, "refund"), order("r4", "nobody", 1, 1, -5.0, "refund")],
        "dim_users": [(u, g, m, *[None] * 7) for u, g, m in (("a", "ga", None), ("a", "g0", "ma"), ("b", "gb", "mb"),
                                                             ("c", None, "mc"), ("bad", "bad", "m"))],
        "dim_attribution": [("c", "gc", None)]})
    src, accepted = load_sources(spark, scratch), (F.col("click_id") != "bad") & (F.col("event_id") != "r2")
    times = [utc(2025, 12, 2) + timedelta(days=n) for n in range(5)]
    expected = whole_runs(spark, src, SyncConfig(), times, accepted).select(*COLUMNS).collect()
    calls, attach = [], selections.enrich_events
    monkeypatch.setattr(selections, "enrich_events", lambda *a, **k: calls.append(1) or attach(*a, **k))
    replayed = replay_runs(spark, src, SyncConfig(), times, f"{scratch}/ledger", accepted)
    assert normalized(replayed.select(*COLUMNS).collect()) == normalized(expected)
    assert {"sent", "failed", "retracted"} == {r["status"] for r in expected}
    assert len(calls) == 1
