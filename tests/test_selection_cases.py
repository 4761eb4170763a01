"""Selection and exclusion rules on small hand-built tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from clickback.config import SyncConfig
from clickback.plans import selections

from helpers import write_tables

UTC = timezone.utc
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
CFG = SyncConfig(as_of=AS_OF, lookback_days=21)
CUTOFF = AS_OF - timedelta(days=21)
T = datetime(2024, 1, 20, 12, tzinfo=UTC)
LOAD = datetime(2024, 1, 25, tzinfo=UTC)


def user(uid, gclid=None, msclkid=None, email=None):
    return (uid, gclid, msclkid, email, None, None, None, None, None, None)


def ledger_row(event_id, event_type, platform, status, sent_at=T, user_id="u1"):
    return (event_id, event_type, platform, "c", T, 1.0, "action", "USD", status, None, None, None, user_id,
            sent_at, sent_at)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    from clickback.session import new_work_dir

    folder = new_work_dir(spark, "cases")
    trials = [
        ("t_at_cutoff", "u1", CUTOFF, LOAD),
        ("t_before_cutoff", "u1", CUTOFF - timedelta(microseconds=1), LOAD),
        ("t_after_as_of", "u1", AS_OF + timedelta(days=2), LOAD),
        ("t_both_sent_google", "u2", T, LOAD),
        ("t_two_sent", "u2", T, LOAD),
        ("t_attr_only", "u3", T, LOAD),
        ("t_empty_gclid", "u4", T, LOAD),
        ("t_two_fails", "u5", T, LOAD),
        ("t_three_fails", "u5", T, LOAD),
        ("p_shared_sent", "u5", T, LOAD),
        ("p_shared_failed", "u5", T, LOAD),
        ("t_null_time", "u1", None, LOAD),
    ]
    payments = [
        ("p_shared_sent", "u5", T, 10.0, "order", "order", "completed", None, "10", LOAD),
        ("p_shared_failed", "u5", T, 10.0, "order", "order", "completed", None, "20", LOAD),
        ("p_annual_case", "u1", T, 5.0, "initial_subscription", "subscription", "completed", "Annual", None, LOAD),
        ("p_null_freq", "u1", T, 5.0, "initial_subscription", "subscription", "completed", None, None, LOAD),
        ("p_plan_010", "u1", T, 5.0, "order", "order", "completed", None, "010", LOAD),
        ("p_zero", "u1", T, 0.0, "order", "order", "completed", None, None, LOAD),
        ("p_pending", "u1", T, 5.0, "order", "order", "pending", None, None, LOAD),
    ]
    users = [user("u1", "g1", "m1", "a@b.com"), user("u2", "g2", "m2"), user("u4", "", None), user("u5", "g5")]
    attribution = [("u3", "g3", None), ("u4", "gf4", None)]
    ledger = [
        ledger_row("t_both_sent_google", "trial_start", "google_ads", "sent"),
        ledger_row("t_two_sent", "trial_start", "google_ads", "sent"),
        ledger_row("t_two_sent", "trial_start", "google_ads", "sent", T + timedelta(days=1)),
        ledger_row("t_two_fails", "trial_start", "google_ads", "failed"),
        ledger_row("t_two_fails", "trial_start", "google_ads", "failed", T + timedelta(days=1)),
        ledger_row("t_three_fails", "trial_start", "google_ads", "failed"),
        ledger_row("t_three_fails", "trial_start", "google_ads", "failed", T + timedelta(days=1)),
        ledger_row("t_three_fails", "trial_start", "google_ads", "failed", T + timedelta(days=2)),
        ledger_row("p_shared_sent", "chat_purchase", "google_ads", "sent"),
        ledger_row("p_shared_failed", "document_purchase", "google_ads", "failed"),
        ledger_row("p_shared_failed", "document_purchase", "google_ads", "failed", T + timedelta(days=1)),
        ledger_row("p_shared_failed", "document_purchase", "google_ads", "failed", T + timedelta(days=2)),
    ]
    return write_tables(spark, folder, {"trials": trials, "payments": payments, "dim_users": users,
                                        "dim_attribution": attribution, "ad_conversion_log": ledger})


def ids(df):
    return sorted(r["event_id"] for r in df.collect())


def test_lookback_is_inclusive_without_upper_bound(spark, warehouse):
    got = ids(selections.unsent_trial_starts(spark, warehouse, CFG))
    assert "t_at_cutoff" in got and "t_after_as_of" in got
    assert "t_before_cutoff" not in got and "t_null_time" not in got


def test_settled_platform_is_resent_by_legacy_selection(spark, warehouse):
    wide = selections.unsent_trial_starts(spark, warehouse, CFG)
    assert ids(wide).count("t_both_sent_google") == 1
    pairs = {(r["event_id"], r["platform"]) for r in selections.pending_pairs(
        *_src(spark, warehouse)).collect()}
    assert ("t_both_sent_google", "microsoft_ads") in pairs
    assert ("t_both_sent_google", "google_ads") not in pairs


def test_repeated_sent_rows_multiply_legacy_rows(spark, warehouse):
    assert ids(selections.unsent_trial_starts(spark, warehouse, CFG)).count("t_two_sent") == 2


def test_attribution_only_user_keeps_null_personal_data(spark, warehouse):
    rows = [r for r in selections.unsent_trial_starts(spark, warehouse, CFG).collect() if r["event_id"] == "t_attr_only"]
    assert len(rows) == 1 and rows[0]["gclid"] == "g3" and rows[0]["email"] is None


def test_empty_click_id_is_selected_but_not_routed(spark, warehouse):
    rows = [r for r in selections.unsent_trial_starts(spark, warehouse, CFG).collect() if r["event_id"] == "t_empty_gclid"]
    assert len(rows) == 1 and rows[0]["gclid"] == ""
    pairs = selections.pending_pairs(*_src(spark, warehouse)).where("event_id = 't_empty_gclid'").count()
    assert pairs == 0


def test_retry_budget(spark, warehouse):
    got = ids(selections.unsent_trial_starts(spark, warehouse, CFG))
    assert "t_two_fails" in got and "t_three_fails" not in got


def test_sent_check_ignores_type_but_failures_are_per_family(spark, warehouse):
    got = ids(selections.unsent_trial_starts(spark, warehouse, CFG))
    assert "p_shared_sent" not in got
    assert "p_shared_failed" in got


def test_zero_budget_acts_like_one(spark, warehouse):
    cfg = SyncConfig(as_of=AS_OF, lookback_days=21, max_retries=0)
    got = ids(selections.unsent_trial_starts(spark, warehouse, cfg))
    assert "t_at_cutoff" in got and "t_two_fails" not in got


def test_payment_classification_is_exact(spark, warehouse):
    events = {r["event_id"]: r["event_type"] for r in selections.all_conversion_events(spark, warehouse).collect()}
    assert events["p_annual_case"] == "monthly_subscription"
    assert events["p_null_freq"] == "monthly_subscription"
    assert events["p_plan_010"] == "document_purchase"
    assert "p_zero" not in events and "p_pending" not in events


def _src(spark, folder):
    from clickback.sources.tables import load_sources

    return load_sources(spark, folder), CFG
