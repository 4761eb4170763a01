"""Batch assignment: caps, positions and one batch per row."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings, strategies as st

from clickback.config import SyncConfig
from clickback.operators.batching import assign_batches


def _rows(spark, n_google, n_microsoft, kind="conversion"):
    data = [("google_ads", kind, "trial_start", f"e{i:05d}") for i in range(n_google)]
    data += [("microsoft_ads", kind, "trial_start", f"e{i:05d}") for i in range(n_microsoft)]
    return spark.createDataFrame(data, "platform string, kind string, event_type string, event_id string")


def test_default_caps(spark):
    out = assign_batches(_rows(spark, 2001, 2001), SyncConfig(), ranges=7).collect()
    sizes = Counter((r["platform"], r["batch_number"]) for r in out)
    assert sorted(v for (p, _), v in sizes.items() if p == "google_ads") == [1, 2000]
    assert sorted(v for (p, _), v in sizes.items() if p == "microsoft_ads") == [1, 1000, 1000]
    first = {r["event_id"] for r in out if r["platform"] == "google_ads" and r["batch_number"] == 0}
    assert first == {f"e{i:05d}" for i in range(2000)}


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 40), st.integers(0, 40), st.integers(1, 7), st.integers(1, 9))
def test_every_row_once_and_in_order(spark, n_g, n_m, cap, ranges):
    cfg = SyncConfig(google_batch_size=cap, microsoft_batch_size=cap + 1)
    out = assign_batches(_rows(spark, n_g, n_m), cfg, ranges=ranges).collect()
    assert len(out) == n_g + n_m
    for platform, n, c in (("google_ads", n_g, cap), ("microsoft_ads", n_m, cap + 1)):
        rows = sorted((r for r in out if r["platform"] == platform), key=lambda r: r["event_id"])
        assert [(r["batch_number"], r["batch_index"]) for r in rows] == [(i // c, i % c) for i in range(n)]


def test_ranges_are_fixed_in_the_plan(spark):
    import contextlib
    import io

    df = assign_batches(_rows(spark, 300, 300), SyncConfig(google_batch_size=7, microsoft_batch_size=5), ranges=5)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "rangepartitioning" not in buf.getvalue()
    first, second = sorted(map(tuple, df.collect())), sorted(map(tuple, df.collect()))
    assert first == second


def test_many_ranges_and_large_batch_numbers(spark):
    from clickback.operators.batching import batch_id

    out = assign_batches(_rows(spark, 500, 0), SyncConfig(google_batch_size=7), ranges=2000).collect()
    assert sorted((r["event_id"], r["batch_number"], r["batch_index"]) for r in out) == [
        (f"e{i:05d}", i // 7, i % 7) for i in range(500)]
    ids = spark.createDataFrame([(1234567,), (123456,)], "batch_number int").selectExpr("*", "'p' platform", "'k' kind")
    assert [r[0] for r in ids.select(batch_id("run")).collect()] == ["run:p:k:1234567", "run:p:k:123456"]
