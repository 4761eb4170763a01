"""The daily run on hand-built tables with a stand-in transport (made up for the test)."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clickback.config import SyncConfig
from clickback.operators.delivery import Answer
from clickback.plans import sync
from clickback.sources import ledger as ledger_store
from clickback.sources.ledger import path_exists
from clickback.sources.tables import load_sources

from helpers import write_tables

UTC = timezone.utc
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
T = datetime(2024, 1, 20, 12, tzinfo=UTC)
LOAD = datetime(2024, 1, 21, tzinfo=UTC)


def accepting_transport():
    """A made-up transport that accepts every batch (built in a closure so it ships to executors by value)."""
    def accept(platform, kind, batch_id, request):
        if platform == "google_ads":
            return Answer(200, "{}")
        return Answer(200, json.dumps({"eventsReceived": len(json.loads(request)["data"])}))
    return accept


def _warehouse(spark, folder):
    users = [("u1", "g1", "m1", " Ann.Lee+x@Gmail.com ", "Ann", "Lee", "Berlin", None, "de", "10115"),
             ("u2", None, "m2", None, None, None, None, None, None, None)]
    trials = [("t1", "u1", T, LOAD), ("t2", "u2", T, LOAD)]
    payments = [("p1", "u1", T + timedelta(hours=1), 9.0, "order", "order", "completed", None, "10", LOAD),
                ("r1", "u1", T + timedelta(days=1), -9.0, "refund", "order", "completed", None, None, LOAD)]
    names = [("google_ads", "trial_start", "G Trial"), ("google_ads", "chat_purchase", "G Chat"),
             ("microsoft_ads", "trial_start", "M Trial"), ("microsoft_ads", "chat_purchase", "M Chat")]
    catalog = [("G Trial", "customers/1/conversionActions/1"), ("G Chat", "customers/1/conversionActions/2")]
    return write_tables(spark, folder, {"trials": trials, "payments": payments, "dim_users": users,
                                        "conversion_action_names": names, "google_action_catalog": catalog})


def test_dry_run_writes_nothing(spark, scratch):
    src = load_sources(spark, _warehouse(spark, f"{scratch}/wh"))
    store = sync.Store.under(f"{scratch}/store")
    result = sync.sync_run(spark, src, SyncConfig(as_of=AS_OF, dry_run=True), store, accepting_transport())
    counts = {(r["family"], r["platform"]): r["pending"] for r in result.summary.collect()}
    assert counts[("trial_start", "google_ads")] == 1 and counts[("trial_start", "microsoft_ads")] == 2
    assert not path_exists(spark, store.ledger) and result.appended.count() == 0


def test_run_records_each_pair_then_retracts(spark, scratch):
    src = load_sources(spark, _warehouse(spark, f"{scratch}/wh"))
    store = sync.Store.under(f"{scratch}/store")
    cfg = SyncConfig(as_of=AS_OF)
    result = sync.sync_run(spark, src, cfg, store, accepting_transport())
    rows = {(r["event_id"], r["platform"]): r for r in result.appended.collect()}
    assert {k: v["status"] for k, v in rows.items()} == {
        ("t1", "google_ads"): "sent", ("t1", "microsoft_ads"): "sent", ("t2", "microsoft_ads"): "sent",
        ("p1", "google_ads"): "sent", ("p1", "microsoft_ads"): "sent",
        ("r1", "google_ads"): "retracted", ("r1", "microsoft_ads"): "retracted",
    }
    assert rows[("p1", "google_ads")]["conversion_action"] == "G Chat"
    assert rows[("r1", "google_ads")]["original_event_id"] == "p1"
    assert rows[("t1", "google_ads")]["sent_at"] == (AS_OF + timedelta(hours=7, minutes=30)).replace(tzinfo=None)
    summary = {r["platform"]: (r["sent"], r["retracted"], r["failed"]) for r in result.summary.collect()}
    assert summary == {"google_ads": (2, 1, 0), "microsoft_ads": (3, 1, 0)}
    again = sync.sync_run(spark, src, replace(cfg, as_of=AS_OF + timedelta(days=1)), store, accepting_transport())
    assert again.appended.count() == 0
    assert ledger_store.read_ledger(spark, store.ledger).count() == 7


def test_outcome_counts_and_explicit_sources(spark, scratch):
    from clickback.plans.monitoring import outcome_counts
    from clickback.sources.tables import scan_sources

    folder = _warehouse(spark, f"{scratch}/wh")
    src = scan_sources(spark, {"trials": f"{folder}/trials.parquet"})
    assert src.trials.count() == 2 and not src.has("payments")
    rows = spark.createDataFrame([("a", "sent"), ("a", "failed"), ("b", "retracted")], "event_type string, status string")
    got = {r["event_type"]: (r["sent"], r["retracted"], r["failed"]) for r in outcome_counts(rows, ["event_type"]).collect()}
    assert got == {"a": (1, 0, 1), "b": (0, 1, 0)}


def rejecting_transport(event_id):
    """A made-up transport whose Google answers reject one event and accept the rest of its batch."""
    def answer(platform, kind, batch_id, request):
        body = json.loads(request)
        if platform != "google_ads":
            return Answer(200, json.dumps({"eventsReceived": len(body["data"])}))
        rows = body.get("conversions") or body["conversion_adjustments"]
        bad = [i for i, row in enumerate(rows) if row["order_id"] == event_id]
        errors = [{"message": "rejected", "location": {"field_path_elements": [{"field_name": "conversions", "index": i}]}} for i in bad]
        return Answer(200, json.dumps({"partial_failure_error": {"message": "some rows failed", "details": [{"errors": errors}]}}
                                      if bad else {}))
    return answer


def _statuses(spark, store):
    rows = ledger_store.read_ledger(spark, store.ledger).where("platform = 'google_ads'").collect()
    return sorted((r["event_id"], r["status"]) for r in rows)


def test_second_run_on_a_day_keeps_rows_and_resends_the_failed_one(spark, scratch):
    src = load_sources(spark, _warehouse(spark, f"{scratch}/wh"))
    store, cfg = sync.Store.under(f"{scratch}/store"), SyncConfig(as_of=AS_OF)
    sync.sync_run(spark, src, cfg, store, rejecting_transport("t1"))
    assert ("t1", "failed") in _statuses(spark, store)
    before = ledger_store.read_ledger(spark, store.ledger).count()
    again = sync.sync_run(spark, src, cfg, store, accepting_transport())
    assert [(r["event_id"], r["status"]) for r in again.appended.collect()] == [("t1", "sent")]
    assert ledger_store.read_ledger(spark, store.ledger).count() == before + 1
    assert {("t1", "failed"), ("t1", "sent")} <= set(_statuses(spark, store))


def test_recording_again_on_a_later_day_adds_nothing(spark, scratch):
    src = load_sources(spark, _warehouse(spark, f"{scratch}/wh"))
    store, cfg = sync.Store.under(f"{scratch}/store"), SyncConfig(as_of=AS_OF)
    sync.ensure_ledger(spark, store.ledger)
    sync.prepare_outbox(spark, src, cfg, store, "one", ("conversion",), ledger_store.read_ledger(spark, store.ledger))
    sync.resume_sync(spark, src, cfg, store, "one", accepting_transport())
    before = ledger_store.read_ledger(spark, store.ledger).count()
    sync.resume_sync(spark, src, replace(cfg, as_of=AS_OF + timedelta(days=3)), store, "one", accepting_transport())
    assert ledger_store.read_ledger(spark, store.ledger).count() == before > 0


def test_repeated_user_does_not_shift_positions(spark, scratch):
    folder = _warehouse(spark, f"{scratch}/wh")
    src = load_sources(spark, folder)
    twice = src.dim_users.unionByName(src.dim_users.withColumn("email", F.lit("other@example.com")))
    twice.write.parquet(f"{scratch}/users")
    src._cache["dim_users"] = spark.read.parquet(f"{scratch}/users")
    store = sync.Store.under(f"{scratch}/store")
    sync.sync_run(spark, src, SyncConfig(as_of=AS_OF), store, rejecting_transport("t1"))
    google = dict(_statuses(spark, store))
    assert google["t1"] == "failed" and google["p1"] == "sent"


def test_run_with_nothing_to_send(spark, scratch):
    src = load_sources(spark, _warehouse(spark, f"{scratch}/wh"))
    store = sync.Store.under(f"{scratch}/store")
    result = sync.sync_run(spark, src, SyncConfig(as_of=AS_OF + timedelta(days=200)), store, accepting_transport())
    assert result.appended.count() == 0


def test_requests_are_built_once_for_all_waves_and_resent_unchanged(spark, scratch, monkeypatch):
    src = load_sources(spark, _warehouse(spark, f"{scratch}/wh"))
    store, cfg = sync.Store.under(f"{scratch}/store"), SyncConfig(as_of=AS_OF, google_batch_size=1, microsoft_batch_size=1)
    built = []
    build = sync.request_bodies
    monkeypatch.setattr(sync, "request_bodies", lambda *args: built.append(1) or build(*args))
    sync.prepare_outbox(spark, src, cfg, store, "one", ("conversion",), src.ledger)
    sync.deliver_outbox(spark, src, cfg, store, "one", accepting_transport(), wave=2)
    requests = sync.read_requests(spark, store, "one")
    assert len(built) == 1 and requests.count() == 5 and requests.select("wave").distinct().count() > 1
    sync.deliver_outbox(spark, src, cfg, store, "one", rejecting_transport("t1"), wave=2)
    assert len(built) == 1 and sync.read_responses(spark, store, "one").count() == 5


def test_next_run_finishes_a_stopped_one_first(spark, scratch):
    src = load_sources(spark, _warehouse(spark, f"{scratch}/wh"))
    store, cfg = sync.Store.under(f"{scratch}/store"), SyncConfig(as_of=AS_OF)

    def stop(*_):
        raise AssertionError("an answered batch was sent again")

    sync.ensure_ledger(spark, store.ledger)
    sync.note_steps(spark, store, ["stopped"], "open")
    sync.prepare_outbox(spark, src, cfg, store, "stopped", ("conversion",), src.ledger)
    sync.deliver_outbox(spark, src, cfg, store, "stopped", accepting_transport())
    recorded, _ = sync.finish_step(spark, src, cfg, store, "stopped", stop)
    assert recorded.where("status = 'sent'").count() == 5 and sync.stopped_steps(spark, store) == []
    result = sync.sync_run(spark, src, cfg, store, accepting_transport())
    assert {r["status"] for r in result.appended.collect()} == {"retracted"} and result.finished.count() == 0
    assert sync.stopped_steps(spark, store) == []


def test_platforms_synced_together_record_what_one_run_does(spark, scratch):
    src = load_sources(spark, _warehouse(spark, f"{scratch}/wh"))
    cfg, columns = SyncConfig(as_of=AS_OF), ["event_type", "event_id", "platform", "status", "original_event_id"]
    found = []
    for name, run in (("one", sync.sync_run), ("both", sync.sync_platforms_together)):
        store = sync.Store.under(f"{scratch}/{name}")
        run(spark, src, cfg, store, accepting_transport())
        found.append(sorted(ledger_store.read_ledger(spark, store.ledger).select(*columns).collect(), key=str))
    assert found[0] == found[1] and len(found[0]) > 4
