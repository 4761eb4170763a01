"""Physical-plan checks: pushdown, no Python in pure jobs, no cross joins, no single-task windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from clickback.plans import delivery, history, monitoring, selections

PURE_JOBS = {
    name: getattr(module, name)
    for module, names in [
        (selections, ["unsent_trial_starts", "unsent_subscriptions", "unsent_refunds", "unsent_without_ledger",
                      "pending_pairs_per_platform", "reference_routed_pairs", "pending_counts",
                      "conversion_sync_dry_run", "dry_run_preview", "resolve_conversion_actions",
                      "resend_to_settled_audit", "empty_click_id_stuck_events", "click_id_coverage",
                      "latest_sent_originals", "refund_matches", "failure_counts"]),
        (delivery, ["google_conversion_payloads", "microsoft_conversion_payloads", "delivery_requests",
                    "assign_delivery_batches", "google_delivery_outcomes", "microsoft_delivery_outcomes",
                    "conversion_ledger_rows", "interrupted_batches_to_resend", "response_error_breakdown"]),
        (monitoring, ["run_summary", "net_conversion_value_daily", "send_latency_percentiles",
                      "attempts_to_success_distribution", "exhausted_events_report", "top_error_messages",
                      "ledger_orphan_events", "refund_original_anomalies", "retraction_coverage",
                      "validate_source_tables", "duplicate_dimension_users", "recent_failures_report",
                      "delivery_batch_latency", "expiring_pending_pairs"]),
        (history, ["trial_to_paid_conversion", "daily_backlog_history", "delivery_state_snapshot"]),
    ]
    for name in names
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(PURE_JOBS))
def test_pure_jobs_stay_in_the_jvm_and_never_pair_everything(spark, data_root, name):
    text = plan_text(PURE_JOBS[name](spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"
    window_args = re.findall(r"\(\d+\) Window\n(?:[^\n]*\n)*?Arguments: ([^\n]*)", text)
    for args in window_args:
        assert "], [" in args, f"{name} has a window without partition keys: {args[:120]}"


def test_lookback_and_columns_reach_the_scans(spark, data_root):
    text = plan_text(selections.pending_pairs_per_platform(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(trial_started_at,2025-12-02" in text
    assert "GreaterThanOrEqual(payment_at,2025-12-02" in text
    assert "ReadSchema: struct<event_id:string,user_id:string,trial_started_at:timestamp>" in text
    assert "ReadSchema: struct<event_id:string,event_type:string,platform:string,status:string>" in text


def test_delivery_is_the_only_python_step(spark):
    from clickback.operators.delivery import Answer, deliver_batches

    requests = spark.createDataFrame([("google_ads", "conversion", "b0", "{}")],
                                     "platform string, kind string, batch_id string, request string")
    text = plan_text(deliver_batches(requests, lambda *a: Answer(200, "{}")))
    assert "MapInPandas" in text
