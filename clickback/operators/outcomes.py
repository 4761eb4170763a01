"""Turn stored batch answers into one outcome per queued row, and outcomes into ledger rows.

Answers name failed rows by their position in the batch, so reconciliation
is a join of the outbox with the decoded errors on (batch_id, batch_index);
no per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickback.config import (
    CONVERSION,
    FAILED,
    GOOGLE,
    MICROSOFT,
    REFUND,
    RETRACTED,
    RETRACTION,
    SENT,
    SyncConfig,
)
from clickback.functions.text import truncate
from clickback.schemas import GOOGLE_RESPONSE, LEDGER_COLUMNS, OUTCOME_COLUMNS

OK = "OK"
UNPARSEABLE = "unparseable response"
MS_TIMEOUT = "CAPI request timed out"
MS_AUTH = "CAPI authentication failed (invalid or expired token)"
GOOGLE_ROW_FIELDS = ("conversions", "conversion_adjustments")
BATCH_KEY = ["platform", "kind", "batch_id"]


def latest_responses(responses: DataFrame) -> DataFrame:
    """One answer per batch: exact repeats once, else the latest ``received_at``."""
    best = F.max(F.struct("received_at", "http_status", "error_kind", "error_text", "body")).alias("r")
    return responses.groupBy(*BATCH_KEY).agg(best).select(
        *BATCH_KEY, "r.received_at", "r.http_status", "r.body", "r.error_kind", "r.error_text")


def _json_object(body: Column) -> Column:
    """True when the body is valid JSON whose top level is an object."""
    return F.try_parse_json(body).isNotNull() & body.rlike(r"^[ \t\r\n]*\{")


def _excerpt(body: Column, n: int) -> Column:
    return F.substring(F.coalesce(body, F.lit("")), 1, n)


def _row_errors(resp: DataFrame, errors: Column, index: Column, message: Column) -> DataFrame:
    """Per (batch, index) the message of the last error naming it, in document order."""
    exploded = resp.select(*BATCH_KEY, F.posexplode(errors).alias("pos", "err"))
    named = exploded.select(*BATCH_KEY, "pos", index.alias("batch_index"), message.alias("message")) \
        .where(F.col("batch_index").isNotNull())
    last = F.max_by(F.struct(F.col("message").alias("m")), "pos")
    return named.groupBy(*BATCH_KEY, "batch_index").agg(last.alias("_last")).select(
        *BATCH_KEY, "batch_index", F.col("_last.m").alias("row_message"), F.lit(True).alias("row_named"))


def _join_outcomes(queued: DataFrame, resp: DataFrame, errors: DataFrame, batch_fail: Column,
                   keep: list[str]) -> DataFrame:
    # Each answer is judged once, before it is joined to its rows; its body goes no further.
    failed = batch_fail.isNotNull() | F.col("error_kind").isNotNull()
    verdicts = resp.select(*BATCH_KEY, failed.alias("batch_failed"), batch_fail.alias("batch_message"))
    rows = queued.join(verdicts, BATCH_KEY, "inner")
    rows = rows.join(errors, [*BATCH_KEY, "batch_index"], "left")
    named = F.coalesce(F.col("row_named"), F.lit(False))
    message = F.when(F.col("batch_failed"), F.col("batch_message")).when(named, F.col("row_message")) \
        .otherwise(F.lit(OK))
    return rows.select(*keep, (~F.col("batch_failed") & ~named).alias("success"), message.alias("message"))


def google_outcomes(outbox: DataFrame, responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Outcomes of Google batches that have an answer.

    An error kind fails every row with its text; a null or non-JSON body fails
    every row as unparseable; otherwise each partial-failure error names the row
    at the index of its first path element on 'conversions' or
    'conversion_adjustments', the last error per row wins, and the rest succeed.
    """
    keep = keep or OUTCOME_COLUMNS[:5]
    resp = latest_responses(responses.where(F.col("platform") == GOOGLE))
    parsed = resp.withColumn("doc", F.from_json(F.when(_json_object(F.col("body")), F.col("body")), GOOGLE_RESPONSE))
    errors_arr = F.flatten(F.transform(F.coalesce(F.col("doc.partial_failure_error.details"), F.array()),
                                       lambda d: F.coalesce(d["errors"], F.array())))
    path_index = F.try_element_at(
        F.filter(F.coalesce(F.col("err.location.field_path_elements"), F.array()),
                 lambda e: e["field_name"].isin(*GOOGLE_ROW_FIELDS)), F.lit(1))["index"]
    errors = _row_errors(parsed, errors_arr, path_index.cast("int"), F.col("err.message"))
    batch_fail = (
        F.when(F.col("error_kind").isNotNull(), F.col("error_text"))
        .when(~_json_object(F.col("body")) | F.col("body").isNull(), F.lit(UNPARSEABLE))
    )
    queued = outbox.where(F.col("platform") == GOOGLE)
    return _join_outcomes(queued, parsed.drop("doc"), errors, batch_fail, keep)


def microsoft_outcomes(outbox: DataFrame, responses: DataFrame, cfg: SyncConfig | None = None,
                       keep: list[str] | None = None) -> DataFrame:
    """Outcomes of Microsoft batches that have an answer, by status and body.

    * error kind 'timeout': conversions fail with the timeout text, retractions
      with the stored error text; any other error kind fails with its text.
    * 200: empty body or no ``error.details``: all succeed; non-JSON body or
      ``"error": null``: all fail as unparseable; each detail with an index
      fails that row with ``<propertyName>: <errorMessage>`` (last one wins).
    * 400, and 401 for retractions: all fail with ``error.message``, else the
      first characters of the body; non-JSON: unparseable.
    * 401 for conversions: all fail with the authentication text.
    * anything else: ``HTTP <status>: <first characters of the body>``.
    """
    cfg = cfg or SyncConfig()
    keep = keep or OUTCOME_COLUMNS[:5]
    resp = latest_responses(responses.where(F.col("platform") == MICROSOFT))
    body = F.col("body")
    v = F.try_parse_json(body)
    empty = body.isNull() | (body == "")
    is_obj = _json_object(body)
    err = F.try_variant_get(v, "$.error", "variant")
    err_present = F.when(is_obj, err.isNotNull()).otherwise(F.lit(False))
    err_null = err_present & F.is_variant_null(err)
    err_obj = err_present & F.schema_of_variant(err).startswith("OBJECT")
    bad_error = err_present & ~err_obj
    details = F.try_variant_get(v, "$.error.details",
                                "array<struct<index:bigint,propertyName:string,errorMessage:string>>")
    message = F.try_variant_get(v, "$.error.message", "string")
    parsed = resp.withColumn("details", F.when(is_obj & err_obj, details))

    status = F.col("http_status")
    kind = F.col("kind")
    unparseable = (~empty & ~is_obj) | err_null | bad_error
    as_400 = F.when(empty, F.lit("")).when(unparseable, F.lit(UNPARSEABLE)) \
        .otherwise(F.coalesce(message, _excerpt(body, cfg.response_excerpt)))
    batch_fail = (
        F.when((F.col("error_kind") == "timeout") & (kind == CONVERSION), F.lit(MS_TIMEOUT))
        .when(F.col("error_kind").isNotNull(), F.col("error_text"))
        .when(status == 200, F.when(~empty & unparseable, F.lit(UNPARSEABLE)))
        .when(status == 400, as_400)
        .when((status == 401) & (kind == CONVERSION), F.lit(MS_AUTH))
        .when(status == 401, as_400)
        .otherwise(F.concat(F.lit("HTTP "), F.coalesce(status.cast("string"), F.lit("None")), F.lit(": "),
                            _excerpt(body, cfg.response_excerpt)))
    )
    detail_msg = F.concat(F.coalesce(F.col("err.propertyName"), F.lit("")), F.lit(": "),
                          F.coalesce(F.col("err.errorMessage"), F.lit("Unknown validation error")))
    only_200 = parsed.where((status == 200) & F.col("error_kind").isNull())
    errors = _row_errors(only_200, F.coalesce(F.col("details"), F.array()), F.col("err.index").cast("int"),
                         detail_msg)
    queued = outbox.where(F.col("platform") == MICROSOFT)
    return _join_outcomes(queued, parsed.drop("details"), errors, batch_fail, keep)


def delivery_outcomes(outbox: DataFrame, responses: DataFrame, cfg: SyncConfig | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """Outcomes of both platforms."""
    return google_outcomes(outbox, responses, keep).unionByName(microsoft_outcomes(outbox, responses, cfg, keep))


_OUTBOX_CARRY = ["platform", "kind", "batch_id", "batch_index", "event_id", "event_type", "user_id", "click_id",
                 "conversion_time", "conversion_value", "conversion_action", "original_event_id"]


def ledger_rows(outcomes: DataFrame, cfg: SyncConfig) -> DataFrame:
    """Ledger rows for outcomes that carry their outbox columns.

    Conversions become 'sent' or 'failed', retractions 'retracted' or 'failed'
    under the refund's id. The message goes to ``api_response`` on success and
    to ``error_message`` otherwise, both truncated to the ledger's limits. No
    personal data is carried.
    """
    is_retraction = F.col("kind") == RETRACTION
    ok = F.col("success")
    status = F.when(~ok, F.lit(FAILED)).when(is_retraction, F.lit(RETRACTED)).otherwise(F.lit(SENT))
    stamp = F.lit(cfg.record_time)
    return outcomes.select(
        F.col("event_id"),
        F.when(is_retraction, F.lit(REFUND)).otherwise(F.col("event_type")).alias("event_type"),
        F.col("platform"),
        F.col("click_id"),
        F.col("conversion_time"),
        F.col("conversion_value"),
        F.col("conversion_action"),
        F.lit(cfg.currency).alias("currency_code"),
        status.alias("status"),
        truncate(F.when(ok, F.col("message")), cfg.api_response_limit).alias("api_response"),
        truncate(F.when(~ok, F.col("message")), cfg.error_message_limit).alias("error_message"),
        F.when(is_retraction, F.col("original_event_id")).alias("original_event_id"),
        F.col("user_id"),
        stamp.alias("sent_at"),
        stamp.alias("created_at"),
    ).select(*LEDGER_COLUMNS)


def outcome_ledger_rows(outbox: DataFrame, responses: DataFrame, cfg: SyncConfig, kind: str | None = None) -> DataFrame:
    """Ledger rows for every answered outbox row (optionally of one kind)."""
    queued = outbox if kind is None else outbox.where(F.col("kind") == kind)
    outcomes = delivery_outcomes(queued, responses, cfg, keep=_OUTBOX_CARRY)
    return ledger_rows(outcomes, cfg)
