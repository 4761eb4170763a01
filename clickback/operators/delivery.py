"""Send outbox batches to the ad platforms from the executors.

The only step that runs Python per record: one call per *batch* (up to
2,000 payloads), made by ``mapInPandas`` on the executors. The caller
supplies the transport, a picklable callable; an exception or timeout
becomes a response row for its batch and the other batches go on.
Responses are written once by the caller and everything after delivery is
derived from that table, so recomputation never re-sends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.config import CONVERSION, GOOGLE, RETRACTION, SyncConfig
from clickback.operators import payloads as pl
from clickback.operators.batching import build_requests

RESPONSE_SCHEMA = ("platform string, kind string, batch_id string, http_status int, body string, "
                   "error_kind string, error_text string, received_at timestamp")


@dataclass(frozen=True)
class Answer:
    """What a transport returns for one batch request."""

    http_status: int | None
    body: str | None


Transport = Callable[[str, str, str, str], Answer]


def request_bodies(outbox: DataFrame, catalog: DataFrame, users: DataFrame, cfg: SyncConfig,
                   customer_id: str = "", kinds: tuple[str, ...] = (CONVERSION, RETRACTION)) -> DataFrame:
    """One JSON request per outbox batch, payloads in batch order.

    Google requests carry ``partial_failure``; Microsoft requests
    ``continueOnValidationError``. Batches are capped, so each collected
    list is bounded by the batch size. ``kinds`` are those in the outbox: without
    conversions the user table is not read.
    """
    key = ["platform", "kind", "batch_id", "batch_index", "event_id", "payload"]
    parts = []
    if CONVERSION in kinds:
        parts += [pl.google_conversion_json(pl.google_conversions(outbox, catalog, users, cfg, keep_position=True)),
                  pl.microsoft_json(pl.microsoft_conversions(outbox, users, cfg, keep_position=True))]
    if RETRACTION in kinds:
        parts += [pl.google_retraction_json(pl.google_retractions(outbox, catalog, keep_position=True)),
                  pl.microsoft_json(pl.microsoft_retractions(outbox, cfg, keep_position=True))]
    items = reduce(DataFrame.unionByName, [part.select(*key) for part in parts])
    batches = build_requests(items, cfg)
    joined = F.array_join(F.col("payloads"), ",")
    google_list = F.when(F.col("kind") == RETRACTION, F.lit("conversion_adjustments")).otherwise(F.lit("conversions"))
    google_body = F.concat(F.lit('{"customer_id":"'), F.lit(customer_id), F.lit('","partial_failure":true,"'),
                           google_list, F.lit('":['), joined, F.lit("]}"))
    microsoft_body = F.concat(F.lit('{"data":['), joined, F.lit('],"continueOnValidationError":true}'))
    return batches.select("platform", "kind", "batch_id",
                          F.when(F.col("platform") == GOOGLE, google_body).otherwise(microsoft_body).alias("request"))


def google_requests(outbox: DataFrame, catalog: DataFrame, users: DataFrame, cfg: SyncConfig,
                    customer_id: str) -> DataFrame:
    """The Google request of each outbox batch, with its operations listed beside the JSON in ``request``.

    Rows whose action Google doesn't list are left out and counted in ``held_back``.
    """
    email = F.filter("user_identifiers", lambda i: i["hashed_email"].isNotNull())
    conversions = pl.google_conversion_json(pl.google_conversions(outbox, catalog, users, cfg, keep_position=True)).select(
        "kind", "batch_id", "batch_index", "conversion_action", "order_id", F.col("conversion_date_time").alias("event_time"),
        F.get(email, F.lit(0))["hashed_email"].alias("hashed_email"), "payload")
    retractions = pl.google_retraction_json(pl.google_retractions(outbox, catalog, keep_position=True)).select(
        "kind", "batch_id", "batch_index", "conversion_action", "order_id", F.col("adjustment_date_time").alias("event_time"),
        F.lit(None).cast("string").alias("hashed_email"), "payload")
    rows = conversions.unionByName(retractions)
    sendable = F.col("conversion_action").isNotNull()
    parts = ["batch_index", "conversion_action", "order_id", "event_time", "hashed_email"]
    batches = rows.groupBy("kind", "batch_id").agg(
        F.array_sort(F.collect_list(F.when(sendable, F.struct(*parts, "payload")))).alias("rows"),
        F.count_if(~sendable).alias("held_back"))
    field = F.when(F.col("kind") == RETRACTION, F.lit("conversion_adjustments")).otherwise(F.lit("conversions"))
    body = F.concat(F.lit('{"customer_id":"'), F.lit(customer_id), F.lit('","partial_failure":true,"'), field, F.lit('":['),
                    F.array_join("rows.payload", ","), F.lit("]}"))
    return batches.select(
        "kind", "batch_id", F.lit(customer_id).alias("customer_id"), F.lit(True).alias("partial_failure"),
        F.transform("rows", lambda r: F.struct(*[r[p].alias(p) for p in parts])).alias("operations"), "held_back",
        body.alias("request"))


def _send_partition(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            out = []
            for row in frame.itertuples(index=False):
                status, body, kind, text = None, None, None, None
                try:
                    answer = transport(row.platform, row.kind, row.batch_id, row.request)
                    status, body = answer.http_status, answer.body
                except TimeoutError as exc:
                    kind, text = "timeout", str(exc)
                except Exception as exc:
                    kind, text = "exception", str(exc)
                out.append((row.platform, row.kind, row.batch_id, status, body, kind, text,
                            pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(out, columns=["platform", "kind", "batch_id", "http_status", "body", "error_kind",
                                             "error_text", "received_at"]).astype({"http_status": "Int32"})
    return run


def deliver_batches(requests: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """Call ``transport`` once per request row on the executors; one response row per batch.

    ``parallelism`` bounds the concurrent calls (platform rate limits).
    """
    n = parallelism or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(n, "batch_id").mapInPandas(_send_partition(transport), RESPONSE_SCHEMA)
