"""Each job against its reference SQL (DuckDB over the same Parquet tables)."""

from __future__ import annotations

from pathlib import Path

import pytest

import clickback.plans as plans_pkg
from clickback.plans import delivery, fates, history, ledger_reports, maintenance, monitoring, personal_data, refund_targets, selections

from helpers import duck_rows, normalized

SQL_DIR = Path(plans_pkg.__file__).parent / "sql"
MODULES = [selections, fates, delivery, monitoring, history, ledger_reports, maintenance, personal_data, refund_targets]
DEFINED = {name: job for m in MODULES for name, job in vars(m).items() if getattr(job, "__module__", None) == m.__name__}
JOBS = {p.stem: DEFINED[p.stem] for p in sorted(SQL_DIR.glob("*.sql")) if p.stem in DEFINED}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    sf_dir = f"{data_root}/{scale}"
    got = normalized(JOBS[name](spark, sf_dir).collect())
    want = normalized(duck_rows(sf_dir, (SQL_DIR / f"{name}.sql").read_text()))
    assert got == want


@pytest.mark.parametrize("name", ["platform_event_times", "late_arriving_events", "trial_to_paid_conversion",
                                  "net_conversion_value_daily", "daily_backlog_history", "run_summary"])
def test_results_do_not_depend_on_the_session_zone(spark, data_root, name):
    sf_dir = f"{data_root}/sf0.01"
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = normalized(JOBS[name](spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == normalized(duck_rows(sf_dir, (SQL_DIR / f"{name}.sql").read_text()))
