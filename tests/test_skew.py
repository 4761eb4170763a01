"""Hot-key splitting gives the same rows as the plain join."""

from __future__ import annotations

import pytest

from clickback.operators.joins import hot_keys, split_skewed_join

from helpers import normalized


def test_split_join_equals_plain_join(spark):
    fact = spark.createDataFrame(
        [("hot", i) for i in range(50)] + [("cold", 1), ("cold", 2), (None, 3), ("lonely", 4)],
        "user_id string, n int")
    dim = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), ("other", "d")],
                                "user_id string, v string")
    assert hot_keys(fact, "user_id", 10) == ["hot"]
    for how in ("left", "inner"):
        split = split_skewed_join(fact, dim, "user_id", how, min_rows=10)
        plain = fact.join(dim, "user_id", how)
        assert normalized(split.select("user_id", "n", "v").collect()) == \
            normalized(plain.select("user_id", "n", "v").collect())


def test_enrichment_with_hot_accounts_equals_plain_joins(spark, data_root):
    from clickback.operators.attribution import enrich_events
    from clickback.operators.events import conversion_events
    from clickback.sources.tables import load_sources

    src = load_sources(spark, f"{data_root}/odd")
    events = conversion_events(src.trials, src.payments)
    split = enrich_events(events, src.dim_users, src.dim_attribution, hot_key_rows=50)
    plain = events.join(src.dim_users, "user_id", "left").join(src.dim_attribution, "user_id", "left")
    cols = sorted(split.columns)
    assert normalized(split.select(*cols).collect()) == normalized(plain.select(*cols).collect())


@pytest.mark.parametrize("name", ["unsent_trial_starts", "pending_pairs_per_platform", "unsent_refunds",
                                  "refund_original_anomalies", "daily_backlog_history"])
def test_splitting_hot_accounts_does_not_change_results(spark, data_root, name):
    from clickback.config import SyncConfig
    from clickback.plans import history, monitoring, selections

    sf_dir = f"{data_root}/odd"
    job = next(getattr(m, name) for m in (selections, monitoring, history) if hasattr(m, name))
    split = normalized(job(spark, sf_dir, SyncConfig(hot_key_rows=50)).collect())
    assert split == normalized(job(spark, sf_dir).collect())
