"""A run step selects its pending rows once and reads personal data only for conversions."""

from __future__ import annotations

from clickback.config import RETRACTION
from clickback.operators.delivery import request_bodies
from clickback.plans.common import open_run
from clickback.plans.sync import outbox_rows


def _tables(df) -> set[str]:
    return {part[: -len(".parquet")] for path in df.inputFiles() for part in path.split("/") if part.endswith(".parquet")}


def test_held_back_rows_come_from_the_selection_made_for_the_outbox(spark, data_root):
    src, cfg = open_run(spark, f"{data_root}/sf0.001")
    rows, held_back = outbox_rows(src, cfg, "test")
    assert rows.count() > 0
    assert not _tables(held_back) & {"trials", "payments", "ad_conversion_log"}


def test_retraction_requests_read_no_users(spark, data_root):
    src, cfg = open_run(spark, f"{data_root}/sf0.001")
    retractions = src.outbox.where("kind = 'retraction'")
    alone = request_bodies(retractions, src.action_catalog, src.dim_users, cfg, kinds=(RETRACTION,))
    assert "dim_users" not in _tables(alone)
    both = request_bodies(retractions, src.action_catalog, src.dim_users, cfg)
    assert sorted(alone.collect()) == sorted(both.collect())
    assert alone.count() > 0
