"""The single-aggregate pending plan equals the composition of anti joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickback.operators.attribution import enrich_events, gate_personal_data, resolve_click_ids, route_by_platform
from clickback.operators.events import conversion_events
from clickback.operators.exclusion import exclude_exhausted, exclude_retracted, exclude_sent
from clickback.plans.selections import pending_pairs, refund_matches_all, unsent_refund_rows
from clickback.sources.tables import load_sources, resolve_clock

from helpers import normalized


def test_pending_pairs_equal_anti_join_composition(spark, data_root):
    for scale in ("sf0.01", "odd"):
        src = load_sources(spark, f"{data_root}/{scale}")
        cfg = resolve_clock(src)
        events = conversion_events(src.trials, src.payments, cutoff=cfg.cutoff)
        routed = route_by_platform(resolve_click_ids(enrich_events(events, src.dim_users, src.dim_attribution,
                                                                   personal=False)),
                                   ["event_id", "event_type", "user_id", "conversion_time", "conversion_value"])
        composed = exclude_exhausted(exclude_sent(routed, src.ledger), src.ledger, cfg.max_retries) \
            .groupBy("event_type", "event_id", "platform").agg(F.min("click_id").alias("click_id"))
        fast = pending_pairs(src, cfg).select("event_type", "event_id", "platform", "click_id")
        assert normalized(fast.collect()) == normalized(composed.collect())


def test_unsent_refunds_equal_anti_join_composition(spark, data_root):
    src = load_sources(spark, f"{data_root}/odd")
    cfg = resolve_clock(src)
    matches = refund_matches_all(src, cutoff=cfg.cutoff)
    composed = exclude_exhausted(exclude_retracted(matches, src.ledger), src.ledger, cfg.max_retries).drop("family")
    assert normalized(unsent_refund_rows(src, cfg).collect()) == normalized(composed.select(*matches.columns).collect())


def test_personal_data_gate(spark):
    df = spark.createDataFrame([("google_ads", "e", "f", "c"), ("microsoft_ads", "e", "f", "c")],
                               "platform string, email string, first_name string, city string")
    on = {r["platform"]: (r["email"], r["first_name"], r["city"]) for r in gate_personal_data(df).collect()}
    assert on == {"google_ads": ("e", "f", "c"), "microsoft_ads": ("e", None, None)}
    off = gate_personal_data(df, enhanced=False).collect()
    assert all(r["email"] is None and r["first_name"] is None for r in off)
