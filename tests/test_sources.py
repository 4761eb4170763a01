"""Sources are read with declared schemas: missing or mistyped columns fail the job."""

from __future__ import annotations

import pytest

from clickback.sources.tables import SchemaMismatch, load_sources


def test_missing_column_fails(spark, scratch):
    spark.createDataFrame([("t1", "u1")], "event_id string, user_id string").write.parquet(f"{scratch}/trials.parquet")
    with pytest.raises(SchemaMismatch, match="missing column trial_started_at"):
        load_sources(spark, scratch).trials


def test_mistyped_column_fails(spark, scratch):
    spark.createDataFrame([("p1", "u1", "12.5")], "payment_id string, user_id string, amount string") \
        .write.parquet(f"{scratch}/payments.parquet")
    with pytest.raises(SchemaMismatch, match="amount is string"):
        load_sources(spark, scratch).payments


def test_decimal_amount_is_accepted_as_double(spark, scratch):
    df = spark.sql("SELECT 'p1' AS payment_id, 'u1' AS user_id, TIMESTAMP'2025-01-01 00:00:00' AS payment_at, "
                   "CAST(12.5 AS DECIMAL(12,2)) AS amount, 'order' AS payment_type, 'order' AS payment_source, "
                   "'completed' AS payment_status, CAST(NULL AS STRING) AS billing_frequency, "
                   "CAST(NULL AS STRING) AS plan_code, TIMESTAMP'2025-01-01 00:00:00' AS ingested_at")
    df.write.parquet(f"{scratch}/payments.parquet")
    payments = load_sources(spark, scratch).payments
    assert dict(payments.dtypes)["amount"] == "double" and payments.first()["amount"] == 12.5
