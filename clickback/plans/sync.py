"""The daily run and its restartable steps, over explicit store locations.

Order of one run, each step writing a table before the next reads it:

1. ``prepare_outbox``: pending conversions with resolved actions, batched and
   positioned, written to the outbox *before* anything is sent.
2. ``deliver_outbox``: one call per unanswered batch from the executors;
   raw answers written once to the responses table.
3. ``record_outcomes``: answers reconciled against the outbox into ledger rows,
   appended to the ledger under the step's run id (idempotent).
4. The same three steps for refund retractions, matched against the ledger
   as it stands after step 3.
5. A summary of the appended rows.

Every run has a tag of its own, also a second one on the same day, so its answers
never meet another run's rows. A stored outbox is not written again:
``resume_sync`` finishes a run that stopped, with the batches it had.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from clickback.config import CONVERSION, GOOGLE, RETRACTION, SyncConfig
from clickback.operators.attribution import resolve_actions
from clickback.operators.batching import assign_batches, batch_id
from clickback.operators.delivery import Transport, deliver_batches, request_bodies
from clickback.operators.joins import broadcast_if_small
from clickback.operators.outcomes import outcome_ledger_rows
from clickback.operators.payloads import catalog_resources
from clickback.plans.delivery import queued_rows
from clickback.plans.ledger_reports import run_tallies
from clickback.plans.monitoring import outcome_summary
from clickback.schemas import LEDGER, OUTBOX, OUTBOX_COLUMNS, RESPONSES
from clickback.session import checkpoint_root
from clickback.sources.ledger import append_ledger, ensure_ledger, path_exists, read_ledger, unrecorded
from clickback.sources.tables import Sources, conform


BATCH_KEY = ["platform", "kind", "batch_id"]
REQUESTS = StructType([StructField(name, StringType()) for name in [*BATCH_KEY, "request"]])
JOURNAL = "tag string, state string"
HELD_BACK_COLUMNS = ["event_type", "event_id", "platform", "action_name", "resource_name"]


@dataclass(frozen=True)
class Store:
    """Where one deployment keeps its tables (a shared file system or object store)."""

    ledger: str
    outbox: str
    responses: str

    @property
    def requests(self) -> str:
        return f"{self.outbox}_requests"

    @property
    def journal(self) -> str:
        return f"{self.outbox}_journal"

    @classmethod
    def under(cls, root: str) -> "Store":
        root = root.rstrip("/")
        return cls(f"{root}/ad_conversion_log", f"{root}/delivery_outbox", f"{root}/delivery_responses")


def run_tag(cfg: SyncConfig, step: str, attempt: str | None = None) -> str:
    """Tag of one step of one run, e.g. '20260101-conversion-5f0c'; without an attempt a stable one."""
    return f"{cfg.require_as_of():%Y%m%d}-{step}" + (f"-{attempt}" if attempt else "")


def _write_run(df: DataFrame, location: str, tag: str) -> None:
    (df.withColumn("run_id", F.lit(tag)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(location))


def _read_run(spark: SparkSession, location: str, schema, name: str, tag: str | Column | None = None) -> DataFrame:
    if not path_exists(spark, location):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(StructType([*schema.fields, StructField("run_id", StringType())])).parquet(location)
    if tag is not None:
        df = df.where(F.col("run_id") == tag if isinstance(tag, str) else tag)
    return conform(df, schema, name)


def read_outbox(spark: SparkSession, store: Store, tag: str | Column | None = None) -> DataFrame:
    """The outbox of one run step, or of those that a condition on ``run_id`` names."""
    return _read_run(spark, store.outbox, OUTBOX, "delivery_outbox", tag)


def read_responses(spark: SparkSession, store: Store, tag: str | None = None) -> DataFrame:
    return _read_run(spark, store.responses, RESPONSES, "delivery_responses", tag)


def outbox_rows(src: Sources, cfg: SyncConfig, tag: str, kinds=(CONVERSION, RETRACTION),
                ledger: DataFrame | None = None, hold_retractions: bool = False,
                queued: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The outbox rows of one run step and the rows held back as unresolved; both without those ``queued`` before.

    Conversions need a resolved action (name, and for Google a resource id);
    retractions carry the original's action name. With ``hold_retractions`` those
    whose action Google no longer lists are held back too, as it would reject them.
    """
    pending = queued_rows(src, cfg, ledger, tuple(kinds)).where(F.col("platform").isin(*cfg.platforms))
    if queued is not None:
        pending = pending.join(queued, ["event_type", "event_id", "platform"], "left_anti")
    # stored, as the rows to send and the rows held back are both taken from it
    checkpoint_root(src.spark)
    pending = pending.checkpoint()
    if not src.has("conversion_action_names"):
        raise ValueError("conversion_action_names is missing: it holds the action and goal names of the ad accounts")
    cols = ["platform", "kind", "event_type", "event_id", "user_id", "click_id", "conversion_time",
            "conversion_value", "conversion_action", "original_event_id"]
    parts, held_back = [], []
    if CONVERSION in kinds:
        resolved = resolve_actions(pending.where(F.col("kind") == CONVERSION), src.action_names, src.action_catalog)
        held_back.append(resolved.where(~F.col("resolved")).select(*HELD_BACK_COLUMNS))
        parts.append(resolved.where(F.col("resolved")).withColumn("conversion_action", F.col("action_name"))
                     .select(*cols))
    if RETRACTION in kinds:
        refunds = (pending.where(F.col("kind") == RETRACTION)
                   .withColumn("conversion_action", F.col("original_conversion_action")))
        if hold_retractions:
            refunds = refunds.join(broadcast_if_small(catalog_resources(src.action_catalog)), "conversion_action", "left")
            sendable = (F.col("platform") != GOOGLE) | F.col("resource_name").isNotNull()
            held_back.append(refunds.where(~sendable).withColumn("action_name", F.col("conversion_action"))
                             .select(*HELD_BACK_COLUMNS))
            refunds = refunds.where(sendable)
        parts.append(refunds.select(*cols))
    batched = assign_batches(reduce(DataFrame.unionByName, parts), cfg)
    out = batched.withColumn("batch_id", batch_id(tag)).withColumn("prepared_at", F.lit(cfg.require_as_of()))
    nothing = src.spark.createDataFrame([], ", ".join(f"{c} string" for c in HELD_BACK_COLUMNS))
    return out.select(*OUTBOX_COLUMNS), reduce(DataFrame.unionByName, held_back, nothing)


def prepare_outbox(spark: SparkSession, src: Sources, cfg: SyncConfig, store: Store, tag: str,
                   kinds=(CONVERSION, RETRACTION), ledger: DataFrame | None = None,
                   hold_retractions: bool = False, queued: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the outbox of one run step, unless it is stored; returns it (read back) and the held-back rows."""
    rows, held_back = outbox_rows(src, cfg, tag, kinds, ledger, hold_retractions, queued)
    if read_outbox(spark, store, tag).isEmpty():
        _write_run(rows, store.outbox, tag)
    return read_outbox(spark, store, tag), held_back


def read_requests(spark: SparkSession, store: Store, tag: str) -> DataFrame:
    """The stored requests of one run step and the wave that each is sent in."""
    schema = StructType([*REQUESTS.fields, StructField("run_id", StringType()), StructField("wave", IntegerType())])
    if not path_exists(spark, store.requests):
        return spark.createDataFrame([], schema).drop("run_id")
    return spark.read.schema(schema).parquet(store.requests).where(F.col("run_id") == tag).drop("run_id")


def store_requests(spark: SparkSession, src: Sources, cfg: SyncConfig, store: Store, tag: str, outbox: DataFrame,
                   customer_id: str, wave: int) -> None:
    """Build and store the requests of the outbox batches that have none yet.

    They hold hashed emails and names and plain address parts, so the folder
    needs the same protection as the user table.
    """
    new = outbox.join(read_requests(spark, store, tag).select(*BATCH_KEY), BATCH_KEY, "left_anti")
    batches = {r["kind"]: r["count"] for r in new.select(*BATCH_KEY).distinct().groupBy("kind").count().collect()}
    waves = -(-sum(batches.values()) // wave)
    if waves:
        (request_bodies(new, src.action_catalog, src.dim_users, cfg, customer_id, tuple(batches)).withColumn("run_id", F.lit(tag))
         .withColumn("wave", F.pmod(F.xxhash64(*BATCH_KEY), F.lit(waves)).cast("int"))
         .write.mode("append").partitionBy("run_id", "wave").parquet(store.requests))


def deliver_outbox(spark: SparkSession, src: Sources, cfg: SyncConfig, store: Store, tag: str,
                   transport: Transport, outbox: DataFrame | None = None, customer_id: str = "",
                   parallelism: int | None = None, wave: int = 1_000) -> DataFrame:
    """Send the run step's batches that have no stored answer yet; store the answers.

    All requests are built and stored first, cut into waves of about ``wave``
    batches. The answers of a wave are stored before the next one goes out, so a
    stop loses the answers of one wave at most, and a resumed step sends the same
    requests again. Returns all stored answers of the step.
    """
    outbox = read_outbox(spark, store, tag) if outbox is None else outbox
    answered = read_responses(spark, store, tag).select(*BATCH_KEY).distinct()
    todo = outbox.join(answered, BATCH_KEY, "left_anti")
    store_requests(spark, src, cfg, store, tag, todo, customer_id, wave)
    requests = read_requests(spark, store, tag).join(answered, BATCH_KEY, "left_anti")
    for number in sorted(r["wave"] for r in requests.select("wave").distinct().collect()):
        responses = deliver_batches(requests.where(F.col("wave") == number).drop("wave"), transport, parallelism)
        (responses.withColumn("run_id", F.lit(tag)).withColumn("attempt", F.lit(uuid.uuid4().hex))
         .write.mode("append").partitionBy("run_id", "attempt").parquet(store.responses))
    return read_responses(spark, store, tag)


def record_outcomes(spark: SparkSession, cfg: SyncConfig, store: Store, tag: str,
                    outbox: DataFrame | None = None, responses: DataFrame | None = None) -> DataFrame:
    """Reconcile the step's answers into ledger rows and append those not recorded yet; returns them.

    The rows are materialized before the append, as they are derived from
    tables that a later step changes.
    """
    outbox = read_outbox(spark, store, tag) if outbox is None else outbox
    responses = read_responses(spark, store, tag) if responses is None else responses
    checkpoint_root(spark)
    run = f"{tag}-record"
    rows = unrecorded(outcome_ledger_rows(outbox, responses, cfg), store.ledger, run).checkpoint()
    append_ledger(rows, store.ledger, run)
    return rows


def note_steps(spark: SparkSession, store: Store, tags: list[str], state: str) -> None:
    """Note in the store's journal that run steps are 'open' or 'finished'."""
    (spark.createDataFrame([(tag, state) for tag in tags], JOURNAL).coalesce(1).write.mode("append").parquet(store.journal))


def stopped_steps(spark: SparkSession, store: Store) -> list[str]:
    """Tags of the run steps that were begun and not finished; a few at most."""
    if not path_exists(spark, store.journal):
        return []
    steps = spark.read.schema(JOURNAL).parquet(store.journal)
    left = steps.where("state = 'open'").join(steps.where("state = 'finished'"), "tag", "left_anti")
    return sorted(r["tag"] for r in left.select("tag").distinct().collect())


def finish_step(spark: SparkSession, src: Sources, cfg: SyncConfig, store: Store, tag: str, transport: Transport,
                customer_id: str = "") -> tuple[DataFrame, DataFrame]:
    """Close a run step that stopped; returns the ledger rows recorded now and the rows held back.

    Stored answers are recorded and stored requests without an answer sent again
    unchanged. Batches without a stored request are cut anew, as a step of their
    own, without the rows whose action Google no longer lists.
    """
    rest = f"{tag}-rest"
    requested = read_requests(spark, store, tag).select(*BATCH_KEY)
    known = requested.unionByName(read_responses(spark, store, tag).select(*BATCH_KEY)).distinct()
    outbox = read_outbox(spark, store, tag)
    unsent = outbox.join(known, BATCH_KEY, "left_anti").join(
        broadcast_if_small(catalog_resources(src.action_catalog)), "conversion_action", "left")
    sendable = (F.col("platform") != GOOGLE) | F.col("resource_name").isNotNull()
    if read_outbox(spark, store, rest).isEmpty():
        batched = assign_batches(unsent.where(sendable).drop("batch_id", "batch_index", "resource_name"), cfg)
        _write_run(batched.withColumn("batch_id", batch_id(rest)).select(*OUTBOX_COLUMNS), store.outbox, rest)
    held_back = unsent.where(~sendable).withColumn("action_name", F.col("conversion_action")).select(*HELD_BACK_COLUMNS).checkpoint()
    begun = outbox.join(known, BATCH_KEY, "left_semi")
    deliver_outbox(spark, src, cfg, store, tag, transport, begun, customer_id)
    recorded = record_outcomes(spark, cfg, store, tag, begun)
    deliver_outbox(spark, src, cfg, store, rest, transport, customer_id=customer_id)
    recorded = recorded.unionByName(record_outcomes(spark, cfg, store, rest))
    note_steps(spark, store, [tag], "finished")
    return recorded, held_back


@dataclass
class RunResult:
    appended: DataFrame
    held_back: DataFrame
    summary: DataFrame
    steps: DataFrame | None = None
    finished: DataFrame | None = None


def summarize(spark: SparkSession, appended: DataFrame) -> DataFrame:
    """Sent, retracted and failed rows per platform, zeros included, and total failures."""
    return outcome_summary(appended)


def sync_run(spark: SparkSession, src: Sources, cfg: SyncConfig, store: Store, transport: Transport,
             customer_id: str = "") -> RunResult:
    """One daily run: conversions, then refund retractions against the updated ledger.

    Steps of earlier runs that stopped are finished first, so that nothing they
    delivered is sent again; ``finished`` holds the ledger rows that this adds.
    Don't start a run while another one works on the same outbox; the ledger may
    be shared (see ``sync_platforms_together``).

    With ``cfg.dry_run`` nothing is written or sent: the summary holds the
    pending counts per family and platform and nothing is appended.
    """
    if cfg.dry_run:
        from clickback.plans.selections import dry_run_counts

        ledger = read_ledger(spark, store.ledger) if path_exists(spark, store.ledger) else None
        counts = dry_run_counts(spark, src, cfg, ledger)
        empty = spark.createDataFrame([], LEDGER)
        return RunResult(empty, spark.createDataFrame([], "event_type string, event_id string, platform string"),
                         counts)
    ensure_ledger(spark, store.ledger)
    checkpoint_root(spark)
    finished = spark.createDataFrame([], LEDGER)
    for stopped in stopped_steps(spark, store):
        finished = finished.unionByName(finish_step(spark, src, cfg, store, stopped, transport, customer_id)[0])
    ledger = read_ledger(spark, store.ledger)
    attempt = uuid.uuid4().hex[:12]
    step = run_tag(cfg, CONVERSION, attempt)
    note_steps(spark, store, [step], "open")
    _, unresolved = prepare_outbox(spark, src, cfg, store, step, (CONVERSION,), ledger)
    held_back = unresolved.checkpoint()
    deliver_outbox(spark, src, cfg, store, step, transport, customer_id=customer_id)
    conversions = record_outcomes(spark, cfg, store, step)
    ledger = read_ledger(spark, store.ledger)
    done, step = step, run_tag(cfg, RETRACTION, attempt)
    note_steps(spark, store, [step], "open")
    _, unresolved = prepare_outbox(spark, src, cfg, store, step, (RETRACTION,), ledger, hold_retractions=True)
    held_back = held_back.unionByName(unresolved.checkpoint())
    deliver_outbox(spark, src, cfg, store, step, transport, customer_id=customer_id)
    retractions = record_outcomes(spark, cfg, store, step)
    note_steps(spark, store, [done, step], "finished")
    appended = conversions.unionByName(retractions)
    return RunResult(appended, held_back, summarize(spark, appended), run_tallies(appended, held_back), finished)


def sync_platforms_together(spark: SparkSession, src: Sources, cfg: SyncConfig, store: Store, transport: Transport,
                            customer_id: str = "") -> dict[str, RunResult]:
    """One daily run per ad platform, all at the same time, so that a slow platform doesn't hold up the others.

    The runs share the ledger and keep outbox, answers and journal apart. What a
    run selects on its platform doesn't depend on the ledger rows of another, so
    together they record what one run for all platforms would. If a run fails,
    the others still finish before its error is raised.
    """
    ensure_ledger(spark, store.ledger)
    checkpoint_root(spark)

    def run(platform: str) -> RunResult:
        own = Store(store.ledger, f"{store.outbox}_{platform}", f"{store.responses}_{platform}")
        return sync_run(spark, src, replace(cfg, platforms=(platform,)), own, transport, customer_id)

    with ThreadPoolExecutor(len(cfg.platforms)) as pool:
        runs = {platform: pool.submit(run, platform) for platform in cfg.platforms}
    return {platform: done.result() for platform, done in runs.items()}


def resume_sync(spark: SparkSession, src: Sources, cfg: SyncConfig, store: Store, tag: str,
                transport: Transport, customer_id: str = "") -> DataFrame:
    """Finish a stopped step: send batches without an answer, then record all answers once."""
    deliver_outbox(spark, src, cfg, store, tag, transport, customer_id=customer_id)
    return record_outcomes(spark, cfg, store, tag)


def seed_run(spark: SparkSession, store: Store, tag: str, outbox: DataFrame,
             responses: DataFrame | None = None) -> None:
    """Store an existing outbox (and its answers) as the tables of run step ``tag``."""
    _write_run(outbox.select(*OUTBOX_COLUMNS), store.outbox, tag)
    if responses is not None:
        (responses.select(*[f.name for f in RESPONSES.fields]).withColumn("run_id", F.lit(tag))
         .withColumn("attempt", F.lit("seed"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "attempt")
         .parquet(store.responses))

