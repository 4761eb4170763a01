"""Disclosures of personal data, and accounts erased from the ledger, on hand-built tables with made-up people."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from clickback.plans.personal_data import erase_accounts, personal_data_disclosures
from clickback.schemas import LEDGER
from clickback.sources.tables import load_sources

from helpers import write_tables

T = datetime(2025, 12, 1, tzinfo=timezone.utc)


def entry(event, user, platform="google_ads", kind="trial_start", status="sent", day=1):
    made = T.replace(day=day)
    return (event, kind, platform, "click", T, 0.0, "a", "USD", status, None, None, None, user, made, made)


def test_each_platform_gets_its_share_alone(spark, scratch):
    users = [("full", None, None, "a@b.c", " ", "Lee", "Rome", " ", "it", None), ("full", None, None, None, None, None, None, "Lazio", None, None),
             ("nameless", None, None, "no address", None, " ", "Rome", None, "it", "1")]
    ledger = [entry("e1", "full"), entry("e1", "full", status="failed", day=3), entry("e2", "full", day=2), entry("r", "full", kind="refund", day=9),
              entry("e1", "full", "microsoft_ads"), entry("e3", "full", "other"), entry("e4", "nameless"), entry("e5", None), entry("e6", "gone")]
    rows = personal_data_disclosures(spark, write_tables(spark, scratch, {"dim_users": users, "ad_conversion_log": ledger})).collect()
    google = {("full", "google_ads", field, 2, 1, 3) for field in ("email", "last_name", "city", "country")}
    assert len(rows) == 5
    assert {(*r[:4], r["first_sent_at"].day, r["last_sent_at"].day) for r in rows} == google | {("full", "microsoft_ads", "email", 1, 1, 1)}


def test_erased_accounts_are_in_no_file_and_counted(spark, scratch):
    ledger = [entry("e1", "gone"), entry("e1", "gone"), entry("r", "gone", kind="refund"), entry("e2", "Kept"), entry("e3", None), entry("e4", "kept")]
    src = load_sources(spark, write_tables(spark, f"{scratch}/wh", {"dim_users": [("kept", *[None] * 9)], "ad_conversion_log": ledger}))
    done = erase_accounts(spark, src.ledger, src.dim_users, f"{scratch}/new")
    assert (done.accounts, done.rows) == (2, 4)
    assert sorted((r["event_id"], r["user_id"], r["click_id"]) for r in done.ledger.collect()) == [
        ("e1", None, None), ("e1", None, None), ("e2", None, None), ("e3", None, "click"), ("e4", "kept", "click"), ("r", None, None)]
    again = erase_accounts(spark, done.ledger, src.dim_users, f"{scratch}/newer")
    assert (again.accounts, again.rows) == (0, 0) and again.ledger.exceptAll(done.ledger).isEmpty()
    with pytest.raises(ValueError):
        erase_accounts(spark, spark.createDataFrame(ledger, LEDGER), src.dim_users, f"{scratch}/new")
