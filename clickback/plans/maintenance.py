"""Jobs on whole ledgers: compaction, and replays of past daily runs for new ad accounts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickback.config import CONVERSION, FAILED, REFUND, RETRACTED, RETRACTION, SENT, SyncConfig
from clickback.functions.times import utc_date
from clickback.operators.events import lookback_filter
from clickback.operators.joins import broadcast_if_small
from clickback.operators.refunds import latest_sent_originals
from clickback.plans.common import open_run
from clickback.plans.delivery import queued_rows
from clickback.plans.selections import attributable_pairs
from clickback.schemas import LEDGER, LEDGER_COLUMNS
from clickback.session import checkpoint_root, new_work_dir
from clickback.sources.ledger import CLUSTERED_BY, append_ledger, ensure_ledger, read_ledger, write_append
from clickback.sources.tables import Sources

# Lists of single ids up to this length are shipped to every task.
ID_LIMIT = 1_000_000


def needed_later(src: Sources, cfg: SyncConfig) -> DataFrame:
    """The ledger with a column `needed`: whether a run now or later can still need the row.

    Needed are all rows about events in the lookback, and each user's latest sent
    conversion per platform, which a coming refund would retract.
    """
    recent = (lookback_filter(src.trials, "trial_started_at", cfg.cutoff).select("event_id")
              .unionByName(lookback_filter(src.payments, "payment_at", cfg.cutoff).select(F.col("payment_id").alias("event_id")))
              .distinct().withColumn("recent", F.lit(True)))
    latest = latest_sent_originals(src.ledger).select(
        "event_id", *[F.col(c).alias(f"latest_{c}") for c in ("user_id", "platform", "conversion_time", "sent_at")])
    # one row per event and (user, platform), so the join adds no rows once they are gathered by event
    originals = latest.groupBy("event_id").agg(F.collect_set(F.struct(*latest.columns[1:])).alias("originals"))
    original = (F.col("status") == SENT) & (F.col("event_type") != REFUND) & F.exists("originals", lambda o: (
        (o["latest_user_id"] == F.col("user_id")) & (o["latest_platform"] == F.col("platform"))
        & o["latest_conversion_time"].eqNullSafe(F.col("conversion_time"))
        & o["latest_sent_at"].eqNullSafe(F.col("sent_at"))))
    marked = src.ledger.join(recent, "event_id", "left").join(originals, "event_id", "left")
    needed = F.coalesce("recent", F.lit(False)) | F.coalesce(original, F.lit(False))
    return marked.select(*LEDGER_COLUMNS, needed.alias("needed"))


def compact_ledger(spark: SparkSession, src: Sources, cfg: SyncConfig, kept: str, archive: str) -> DataFrame:
    """Write the needed ledger rows to a new ledger and all others to an archive; returns the new ledger.

    The old ledger stays as it is. Compact between runs: the new ledger no longer
    tells which run wrote a row, so a stopped run can't be resumed on it.
    """
    checkpoint_root(spark)
    marked = needed_later(src, cfg).checkpoint()
    written = 0
    for location, rows in ((kept, marked.where("needed")), (archive, marked.where(~F.col("needed")))):
        ensure_ledger(spark, location)
        written += append_ledger(rows, location, "compacted")
    if written != src.ledger.count():
        raise RuntimeError("the ledger changed while it was compacted; compact it again into new places")
    return read_ledger(spark, kept)


def compact_delivery_ledger(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """The ledger rows that later runs can need; the others are archived beside them."""
    src, cfg = open_run(spark, source_dir, config)
    place = new_work_dir(spark, "compaction")
    return compact_ledger(spark, src, cfg, f"{place}/ad_conversion_log", f"{place}/archive")


def write_by_day(ledger: DataFrame, location: str) -> DataFrame:
    """Write a ledger to a new place, one folder per UTC send day; returns it read back, with ``sent_date``.

    The rows of a day lie in order of event type, platform and status, in as few
    files as their size asks for; a large day is shared by several tasks. Rows
    without a send time have a folder of their own. The old ledger stays as it is.
    """
    order = ["sent_date", *CLUSTERED_BY, "event_id"]
    rows = ledger.select(*LEDGER_COLUMNS).withColumn("sent_date", utc_date("sent_at"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("sent_date").parquet(location)
    return read_by_day(ledger.sparkSession, location)


def read_by_day(spark: SparkSession, location: str) -> DataFrame:
    """A ledger written by ``write_by_day``; a filter on ``sent_date`` reads the files of those days alone."""
    return spark.read.schema(StructType([*LEDGER.fields, StructField("sent_date", DateType())])).parquet(location)


def cluster_ledger_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ledger, rewritten by send day."""
    src, _ = open_run(spark, source_dir, clock=False)
    return write_by_day(src.ledger, f"{new_work_dir(spark, 'by-day')}/ad_conversion_log")


def _rows_with(rows: DataFrame, also: Column | None = None, **ids: DataFrame) -> DataFrame:
    """The ``rows`` with one of the given ids in the column named after them, or for which ``also`` holds."""
    columns, found = rows.columns, F.lit(False) if also is None else also
    for column, values in ids.items():
        listed = values.toDF(column).distinct().withColumn(f"_{column}_listed", F.lit(True))
        rows = rows.join(broadcast_if_small(listed, ID_LIMIT), column, "left")
        found = found | F.col(f"_{column}_listed").isNotNull()
    return rows.where(found).select(*columns)


def _stored(rows: DataFrame, location: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def replay_runs(spark: SparkSession, src: Sources, cfg: SyncConfig, run_times: Iterable[datetime], location: str,
                accepted: Column) -> DataFrame:
    """Replay daily runs into the ledger at `location`; returns the ledger.

    Each run sees the facts loaded before it and the ledger that earlier ones left.
    Nothing is sent: `accepted`, a condition on queued rows, says what succeeds.
    """
    ensure_ledger(spark, location)
    times = list(run_times)
    while times:
        end = next((n for n in range(1, len(times)) if times[n] < times[n - 1]), len(times))
        _replay_forward(spark, src, cfg, times[:end], location, accepted)
        times = times[end:]
    return read_ledger(spark, location)


def _replay_forward(spark: SparkSession, src: Sources, cfg: SyncConfig, times: list[datetime], location: str,
                    accepted: Column) -> None:
    """Replay runs of which none is earlier than the one before.

    Click ids are attached once for all runs. A run then judges only what can be
    pending: all that was pending in the run before was queued there, so this is

    * conversions that no run saw before, and those that failed in the last run;
    * refunds that no run saw before, those that failed in the last run, and those
      of users with a conversion sent just now, which may be their first.

    They are judged against all ledger rows about them. A conversion that no run saw
    before has none, unless its id was seen or in the ledger already.
    """
    checkpoint_root(spark)
    place, first = new_work_dir(spark, "replay"), replace(cfg, as_of=times[0])
    run = sum((F.col("ingested_at") >= F.lit(time)).cast("int") for time in times)
    facts = src.with_frames(**{name: src.table(name).withColumn("run", run).where(F.col("run") < len(times))
                               for name in ("trials", "payments")})
    pairs = _stored(attributable_pairs(facts, first, ("run",)), f"{place}/pairs", "run")
    refunds = _stored(lookback_filter(facts.payments, "payment_at", first.cutoff)
                      .where(F.col("payment_type").isin("refund", "order_refund")), f"{place}/refunds")
    seen_again = pairs.groupBy("event_id").agg(F.min("run").alias("first"), F.max("run").alias("last")).where("first < last")
    known = seen_again.select("event_id").unionByName(read_ledger(spark, location).select("event_id")).checkpoint()

    def recorded(number: int, kind: str, status: str) -> DataFrame:
        run_id = f"{times[number]:%Y%m%d}-{kind}" if number >= 0 else ""
        return read_ledger(spark, location, (F.col("run_id") == run_id) & (F.col("status") == status))

    for number, time in enumerate(times):
        today, new = replace(cfg, as_of=time), F.col("run") == number
        for kind, success in ((CONVERSION, SENT), (RETRACTION, RETRACTED)):
            ledger, failed = read_ledger(spark, location), recorded(number - 1, kind, FAILED).select("event_id")
            if kind == RETRACTION:
                due = _stored(_rows_with(
                    lookback_filter(refunds.where(F.col("run") <= number), "payment_at", today.cutoff), new,
                    payment_id=failed, user_id=recorded(number, CONVERSION, SENT).select("user_id")), f"{place}/due-{number}")
                ledger = _rows_with(ledger, event_id=due.select("payment_id"), user_id=due.select("user_id"))
                queued = queued_rows(src.with_frames(payments=due), today, ledger, (kind,))
            elif cfg.routing == "legacy":  # sends again what is settled
                view = src.with_frames(trials=facts.trials.where(F.col("run") <= number),
                                       payments=facts.payments.where(F.col("run") <= number))
                queued = queued_rows(view, today, ledger, (kind,))
            else:
                open_pairs = pairs.where(new).unionByName(_rows_with(pairs.where(F.col("run") < number), event_id=failed))
                queued = queued_rows(src, today, _rows_with(ledger, event_id=known.unionByName(failed)), (kind,),
                                     lookback_filter(open_pairs, "conversion_time", today.cutoff))
            known_columns = {"status": F.when(accepted, success).otherwise(FAILED), "sent_at": F.lit(time), "created_at": F.lit(time),
                             "currency_code": F.lit(cfg.currency), "conversion_action": F.col("original_conversion_action")}
            rows = queued.select(*[
                (known_columns[f.name] if f.name in known_columns else F.col(f.name) if f.name in queued.columns else F.lit(None))
                .cast(f.dataType).alias(f.name) for f in LEDGER])
            write_append(rows, location, f"{time:%Y%m%d}-{kind}")
