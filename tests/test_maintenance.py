"""Ledger compaction, Google requests and tallies of runs."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from clickback.config import SyncConfig
from clickback.operators.delivery import google_requests
from clickback.plans import ledger_reports
from clickback.plans.common import open_run
from clickback.plans.maintenance import compact_ledger
from clickback.plans.selections import pending_pairs, unsent_refund_rows
from clickback.schemas import LEDGER_COLUMNS
from clickback.sources.ledger import read_ledger

from helpers import normalized


def test_compaction_keeps_every_row_somewhere_and_changes_no_selection(spark, data_root, scratch):
    src, cfg = open_run(spark, f"{data_root}/odd")
    kept = compact_ledger(spark, src, cfg, f"{scratch}/kept", f"{scratch}/archive")
    both = kept.unionAll(read_ledger(spark, f"{scratch}/archive"))
    assert normalized(both.collect()) == normalized(src.ledger.select(*LEDGER_COLUMNS).collect())
    assert 0 < kept.count() < src.ledger.count()
    for days in (0, 9):
        later = replace(cfg, as_of=cfg.as_of + timedelta(days=days))
        for selection in (pending_pairs, unsent_refund_rows):
            assert normalized(selection(src, later, kept).collect()) == normalized(selection(src, later).collect())


def test_google_requests_hold_one_operation_per_row_that_can_be_sent(spark, data_root):
    src, _ = open_run(spark, f"{data_root}/odd", clock=False)
    outbox = src.outbox.where("platform = 'google_ads'")
    requests = google_requests(src.outbox, src.action_catalog, src.dim_users, SyncConfig(), "1").collect()
    assert sum(len(r["operations"]) + r["held_back"] for r in requests) == outbox.count()
    for r in requests:
        body = json.loads(r["request"])
        sent = body["conversions" if r["kind"] == "conversion" else "conversion_adjustments"]
        assert [o["order_id"] for o in sent] == [o["order_id"] for o in r["operations"]]
        assert [o["batch_index"] for o in r["operations"]] == sorted(o["batch_index"] for o in r["operations"])


def test_step_tallies_add_up_to_the_outbox(spark, data_root):
    src, _ = open_run(spark, f"{data_root}/odd", clock=False)
    rows = ledger_reports.run_step_tallies(spark, f"{data_root}/odd").collect()
    assert len(rows) == 10 and all(r["queued"] == r["succeeded"] + r["failed"] + r["unanswered"] for r in rows)
    assert sum(r["queued"] for r in rows) == src.outbox.count()
    waiting = src.outbox.join(src.responses, ["platform", "kind", "batch_id"], "left_anti")
    assert sum(r["unanswered"] for r in rows) == waiting.agg(F.count("*")).first()[0]
