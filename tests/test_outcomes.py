"""Response decision table: each canned answer covers a batch of three rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from clickback.operators.outcomes import google_outcomes, microsoft_outcomes
from clickback.schemas import OUTBOX, RESPONSES

T = datetime(2026, 1, 1, 7, 30, tzinfo=timezone.utc)

# (platform, kind, http_status, body, error_kind, error_text) -> expected (success, message) for rows 0..2.
MS_CASES = [
    (("conversion", 200, "", None, None), [(True, "OK")] * 3),
    (("conversion", 200, '{"error":{"details":[{"index":1,"propertyName":"a","errorMessage":"x"},'
                         '{"index":1,"propertyName":"b","errorMessage":"y"}]}}', None, None),
     [(True, "OK"), (False, "b: y"), (True, "OK")]),
    (("conversion", 200, '{"error":{"details":[{"index":0},{"errorMessage":"z"}]}}', None, None),
     [(False, ": Unknown validation error"), (True, "OK"), (True, "OK")]),
    (("conversion", 400, '{"error":{"message":"bad"}}', None, None), [(False, "bad")] * 3),
    (("conversion", 401, '{"error":{"message":"expired"}}', None, None),
     [(False, "CAPI authentication failed (invalid or expired token)")] * 3),
    (("retraction", 401, '{"error":{"message":"expired"}}', None, None), [(False, "expired")] * 3),
    (("conversion", 503, "busy", None, None), [(False, "HTTP 503: busy")] * 3),
    (("conversion", None, None, "timeout", "read timed out"), [(False, "CAPI request timed out")] * 3),
    (("retraction", None, None, "timeout", "read timed out"), [(False, "read timed out")] * 3),
    (("conversion", 200, "<html>", None, None), [(False, "unparseable response")] * 3),
    (("conversion", 200, '{"error":null}', None, None), [(False, "unparseable response")] * 3),
    (("conversion", 200, '{"eventsReceived":3}', None, None), [(True, "OK")] * 3),
    (("conversion", 202, '{"eventsReceived":3}', None, None), [(False, 'HTTP 202: {"eventsReceived":3}')] * 3),
]

GOOGLE_CASES = [
    (("conversion", 200, "{}", None, None), [(True, "OK")] * 3),
    (("conversion", 200, '{"partial_failure_error":{"details":[{"errors":['
                         '{"message":"first","location":{"field_path_elements":[{"field_name":"conversions","index":2}]}},'
                         '{"message":"second","location":{"field_path_elements":[{"field_name":"conversions","index":2}]}}'
                         ']}]}}', None, None),
     [(True, "OK"), (True, "OK"), (False, "second")]),
    (("conversion", 200, '{"partial_failure_error":{"details":[{"errors":[{"message":"notice","location":'
                         '{"field_path_elements":[{"field_name":"customer_id"}]}}]}]}}', None, None),
     [(True, "OK")] * 3),
    (("retraction", 200, '{"partial_failure_error":{"details":[{"errors":[{"message":"gone","location":'
                         '{"field_path_elements":[{"field_name":"conversion_adjustments","index":0}]}}]}]}}',
      None, None), [(False, "gone"), (True, "OK"), (True, "OK")]),
    (("conversion", None, None, "exception", "deadline exceeded"), [(False, "deadline exceeded")] * 3),
    (("conversion", 200, "not json", None, None), [(False, "unparseable response")] * 3),
    (("conversion", 200, None, None, None), [(False, "unparseable response")] * 3),
]


def _tables(spark, platform, cases):
    outbox, responses = [], []
    for n, ((kind, status, body, error_kind, error_text), _) in enumerate(cases):
        batch = f"b{n}"
        for i in range(3):
            outbox.append((platform, kind, batch, i, f"e{n}_{i}", "trial_start", "u", "c", T, 1.0, "a", None, T))
        responses.append((platform, kind, batch, status, body, error_kind, error_text, T))
    return spark.createDataFrame(outbox, OUTBOX), spark.createDataFrame(responses, RESPONSES)


@pytest.mark.parametrize("platform,cases,fn", [
    ("microsoft_ads", MS_CASES, lambda o, r: microsoft_outcomes(o, r)),
    ("google_ads", GOOGLE_CASES, lambda o, r: google_outcomes(o, r)),
])
def test_decision_table(spark, platform, cases, fn):
    outbox, responses = _tables(spark, platform, cases)
    got = {(r["batch_id"], r["batch_index"]): (r["success"], r["message"]) for r in fn(outbox, responses).collect()}
    for n, (_, expected) in enumerate(cases):
        assert [got[(f"b{n}", i)] for i in range(3)] == expected, f"case {n}"


def test_repeated_and_missing_answers(spark):
    outbox, _ = _tables(spark, "google_ads", GOOGLE_CASES[:2])
    early = datetime(2026, 1, 1, 7, 0, tzinfo=timezone.utc)
    responses = spark.createDataFrame([
        ("google_ads", "conversion", "b0", 200, "not json", None, None, early),
        ("google_ads", "conversion", "b0", 200, "{}", None, None, T),
        ("google_ads", "conversion", "b0", 200, "{}", None, None, T),
    ], RESPONSES)
    rows = google_outcomes(outbox, responses).collect()
    assert len(rows) == 3 and all(r["success"] for r in rows)


def test_error_without_message_still_fails_its_row(spark):
    cases = [(("conversion", 200, '{"partial_failure_error":{"details":[{"errors":[{"location":'
                                  '{"field_path_elements":[{"field_name":"conversions","index":1}]}}]}]}}',
               None, None), [(True, "OK"), (False, None), (True, "OK")])]
    outbox, responses = _tables(spark, "google_ads", cases)
    got = {r["batch_index"]: (r["success"], r["message"]) for r in google_outcomes(outbox, responses).collect()}
    assert [got[i] for i in range(3)] == cases[0][1]
