"""Selections, routing and batching on a small warehouse whose results are worked out by hand.

The account `both` has click ids of both platforms; `google` has one of Google's and an empty one of Microsoft's.
`half` was sent to Google only, `done` to both, and `tired` failed three times at Google. `paper` has an action name
without a catalog entry. `new` leaves the lookback within a week; `old` has left it. `back` refunds the account `both`.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from clickback.config import SyncConfig
from clickback.plans import delivery, monitoring, selections

from helpers import normalized, write_tables

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
CFG = SyncConfig(as_of=AS_OF)
T = datetime(2024, 1, 20, 12, tzinfo=timezone.utc)
OLD = datetime(2024, 1, 4, tzinfo=timezone.utc)


def warehouse(spark, folder):
    def payment(name, user, amount, kind="order", plan="10"):
        return (name, user, T, amount, kind, "order", "completed", None, plan, T)

    def entry(event, kind, platform, status, value=1.0):
        return (event, kind, platform, "c", T, value, "G Chat", "USD", status, None, None, None, "both", T, T)

    def user(name, google, microsoft):
        return (name, google, microsoft, *[None] * 7)

    return write_tables(spark, folder, {
        "trials": [("new", "both", OLD, OLD), ("old", "both", OLD - timedelta(days=30), OLD)],
        "payments": [payment("half", "both", 5.0), payment("tired", "google", 7.0), payment("paper", "google", 9.0, plan="20"),
                     payment("done", "both", 4.0), payment("back", "both", -4.0, "refund")],
        "dim_users": [user("both", "g1", "m1"), user("google", "g2", "")],
        "ad_conversion_log": [entry("half", "chat_purchase", "google_ads", "sent"), *[entry("tired", "chat_purchase", "google_ads", "failed")] * 3,
                              entry("done", "chat_purchase", "google_ads", "sent"), entry("done", "chat_purchase", "microsoft_ads", "sent")],
        "conversion_action_names": [("google_ads", "chat_purchase", "G Chat"), ("google_ads", "document_purchase", "G Paper"),
                                    ("google_ads", "trial_start", "G Trial"), ("microsoft_ads", "chat_purchase", "M Chat")],
        "google_action_catalog": [("G Chat", "actions/2"), ("G Chat", "actions/1"), ("G Trial", "actions/3")],
    })


@pytest.fixture(scope="module")
def folder(spark):
    from clickback.session import new_work_dir

    return warehouse(spark, new_work_dir(spark, "worked"))


NOON, MIDNIGHT = T.replace(tzinfo=None), OLD.replace(tzinfo=None)
NEW = [("trial_start", "new", "google_ads", "both", "g1", MIDNIGHT, 0.0), ("trial_start", "new", "microsoft_ads", "both", "m1", MIDNIGHT, 0.0)]
HALF = ("chat_purchase", "half", "microsoft_ads", "both", "m1", NOON, 5.0)
PAPER = ("document_purchase", "paper", "google_ads", "google", "g2", NOON, 9.0)

CASES = {
    selections.pending_pairs_per_platform: [*NEW, HALF, PAPER],
    # judged per event, so half goes to Google again, and so does tired, whose empty Microsoft id counts as pending
    selections.reference_routed_pairs: [
        *NEW, HALF, PAPER, ("chat_purchase", "half", "google_ads", "both", "g1", NOON, 5.0),
        ("chat_purchase", "tired", "google_ads", "google", "g2", NOON, 7.0)],
    selections.resend_to_settled_audit: [("chat_purchase", "half", "google_ads", "sent"), ("chat_purchase", "tired", "google_ads", "exhausted")],
    selections.pending_counts: [("trial_start", 1, 1, 1), ("subscription", 0, 0, 0), ("document_purchase", 1, 1, 0), ("chat_purchase", 2, 2, 1),
                                ("refund", 2, 1, 1)],
    selections.conversion_sync_dry_run: [
        ("trial_start", "google_ads", 1), ("trial_start", "microsoft_ads", 1), ("subscription", "google_ads", 0),
        ("subscription", "microsoft_ads", 0), ("document_purchase", "google_ads", 1), ("document_purchase", "microsoft_ads", 0),
        ("chat_purchase", "google_ads", 0), ("chat_purchase", "microsoft_ads", 1), ("refund", "google_ads", 1), ("refund", "microsoft_ads", 1)],
    selections.dry_run_preview: [
        ("trial_start", "google_ads", 1, "new", "g1", 0.0), ("trial_start", "microsoft_ads", 1, "new", "m1", 0.0),
        ("document_purchase", "google_ads", 1, "paper", "g2", 9.0), ("chat_purchase", "microsoft_ads", 1, "half", "m1", 5.0)],
    selections.resolve_conversion_actions: [
        ("trial_start", "new", "google_ads", "G Trial", "actions/3", True), ("trial_start", "new", "microsoft_ads", None, None, False),
        ("chat_purchase", "half", "microsoft_ads", "M Chat", None, True), ("document_purchase", "paper", "google_ads", "G Paper", None, False)],
    selections.unresolved_action_report: [
        ("google_ads", "document_purchase", "no_catalog_entry", 1), ("microsoft_ads", "trial_start", "no_action_name", 1)],
    delivery.assign_delivery_batches: [
        ("google_ads", "conversion", "trial_start", "new", 0, 0), ("google_ads", "conversion", "document_purchase", "paper", 0, 1),
        ("microsoft_ads", "conversion", "chat_purchase", "half", 0, 0), ("microsoft_ads", "conversion", "trial_start", "new", 0, 1),
        ("google_ads", "retraction", "refund", "back", 0, 0), ("microsoft_ads", "retraction", "refund", "back", 0, 0)],
    monitoring.expiring_pending_pairs: [("google_ads", "trial_start", 1, 0.0), ("microsoft_ads", "trial_start", 1, 0.0)],
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_worked_results(spark, folder, job):
    assert normalized(job(spark, folder, CFG).collect()) == normalized(CASES[job])
