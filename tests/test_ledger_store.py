"""Ledger store: creation, idempotent appends, constraint checks, state upserts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from clickback.plans import state_store
from clickback.schemas import LEDGER
from clickback.sources import ledger as store

T = datetime(2025, 12, 31, 7, 30, tzinfo=timezone.utc)


def row(event_id, status="sent", sent_at=T, platform="google_ads"):
    return (event_id, "trial_start", platform, "c", T, 0.0, "a", "USD", status, "OK", None, None, "u", sent_at, sent_at)


def test_ensure_creates_once(spark, scratch):
    location = f"{scratch}/ledger"
    assert store.ensure_ledger(spark, location) == {"existed": False, "available": True, "row_count": 0}
    store.append_ledger(spark.createDataFrame([row("a")], LEDGER), location, "r1")
    assert store.ensure_ledger(spark, location) == {"existed": True, "available": True, "row_count": 1}


def test_append_is_idempotent_per_run(spark, scratch):
    location = f"{scratch}/ledger"
    rows = spark.createDataFrame([row("a"), row("b")], LEDGER)
    assert store.append_ledger(rows, location, "r1") == 2
    store.append_ledger(rows, location, "r1")
    store.append_ledger(spark.createDataFrame([row("c")], LEDGER), location, "r2")
    assert sorted(r["event_id"] for r in store.read_ledger(spark, location).collect()) == ["a", "b", "c"]
    assert store.append_ledger(spark.createDataFrame([], LEDGER), location, "r3") == 0


def test_required_columns_are_checked(spark, scratch):
    bad = spark.createDataFrame([row(None)], LEDGER)
    with pytest.raises(store.LedgerConstraintError):
        store.append_ledger(bad, f"{scratch}/ledger", "r1")


def test_state_upsert_equals_full_snapshot_and_is_idempotent(spark, scratch):
    from clickback.operators.state import state_of

    day1 = datetime(2025, 12, 30, tzinfo=timezone.utc)
    old = [row("a", "failed", day1), row("a", "failed", day1), row("b", "sent", day1)]
    new = [row("a", "sent", T), row("a", "failed", T), row("c", "failed", T)]
    location = f"{scratch}/state"
    state_store.upsert_state(spark, location, spark.createDataFrame(old, LEDGER), "d1")
    merged = state_store.upsert_state(spark, location, spark.createDataFrame(new, LEDGER), "d2")
    again = state_store.upsert_state(spark, location, spark.createDataFrame(new, LEDGER), "d2")
    full = state_of(spark.createDataFrame(old + new, LEDGER))
    key = sorted
    assert key(map(tuple, merged.collect())) == key(map(tuple, full.collect())) == key(map(tuple, again.collect()))
    a = [r for r in merged.collect() if r["event_id"] == "a"][0]
    assert (a["last_status"], a["attempts"], a["failures"], a["sent_rows"]) == ("sent", 3, 2, 1)


def test_table_without_the_declared_columns_is_not_available(spark, scratch):
    spark.createDataFrame([("a", "sent")], "event_id string, status string").write.parquet(f"{scratch}/ledger")
    assert not store.ensure_ledger(spark, f"{scratch}/ledger")["available"]


def test_empty_table_with_other_columns_is_not_available(spark, scratch):
    spark.createDataFrame([], "event_id string, status string").write.parquet(f"{scratch}/ledger")
    assert not store.ensure_ledger(spark, f"{scratch}/ledger")["available"]


def test_recent_rows_are_read_from_their_days_alone(spark, scratch):
    from clickback.plans.maintenance import write_by_day

    rows = spark.createDataFrame([row("a"), row("b", sent_at=T.replace(day=1)), row("b", sent_at=T.replace(day=1)), row("c", sent_at=None)], LEDGER)
    store.append_ledger(rows, f"{scratch}/ledger", "r1")
    recent = store.read_ledger(spark, f"{scratch}/ledger", store.sent_since(T.replace(hour=0)))
    clustered = write_by_day(rows, f"{scratch}/by-day")
    assert sorted(map(str, clustered.drop("sent_date").collect())) == sorted(map(str, rows.collect()))
    for found in (recent, clustered.where("sent_date = date'2025-12-31'")):
        assert [r["event_id"] for r in found.collect()] == ["a"]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "sent_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_merged_refund_targets_equal_those_of_the_whole_ledger(spark, scratch):
    from clickback.operators.refunds import latest_sent_originals
    from clickback.plans.refund_targets import merge_targets, read_targets

    def sent(event, hour, day):
        made = T.replace(day=day)
        return (event, "trial_start", "google_ads", "c", T.replace(hour=hour), 0.0, "a", "USD", "sent", None, None, None, "u", made, made)

    days = [[sent("first", 5, 28)], [sent("earlier", 4, 29)], [sent("later", 6, 30), row("other", "failed")]]
    changed = [[r["old_event_id"] for r in merge_targets(spark, f"{scratch}/t", spark.createDataFrame(rows, LEDGER), str(n)).collect()]
               for n, rows in enumerate([*days, days[2]])]
    assert changed == [[None], [], ["first"], []]
    whole = latest_sent_originals(spark.createDataFrame(sum(days, []), LEDGER))
    assert read_targets(spark, f"{scratch}/t").collect() == whole.collect()


def test_unfinished_appends_stay_unseen_and_writers_dont_disturb_each_other(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor
    from pathlib import Path

    location = f"{scratch}/ledger"
    store.ensure_ledger(spark, location)
    frames = [spark.createDataFrame([row(f"{n}-{i}") for i in range(50)], LEDGER) for n in range(4)]
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda n: store.append_ledger(frames[n], location, f"r{n}"), range(4))) == [50] * 4
    assert store.read_ledger(spark, location).count() == 200
    # an append that stopped before its marker was written
    store.stored_rows(spark, location).drop("run_id").write.parquet(f"{location}/append=stopped/sent_date=2025-12-31/run_id=r9")
    assert not Path(f"{location}/append=stopped/{store.COMMITTED}").exists()
    assert store.read_ledger(spark, location).count() == 200
