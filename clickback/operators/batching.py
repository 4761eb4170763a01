"""Cut queued rows into capped platform batches and group them into requests.

Batch numbers follow one global order per (platform, kind), which a plain
ranking window would compute in a single task per group. Instead the rows are
sorted into key ranges and stored, numbered by their place in the range, and
shifted by the sizes of the preceding ranges (one row per range and group).
Every task handles about one range, however large a platform's backlog is, and
the stored rows keep their numbers if a task runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickback.config import CONVERSION, GOOGLE, PLATFORMS, RETRACTION, SyncConfig
from clickback.session import checkpoint_root

# monotonically_increasing_id holds the partition above this many bits, the place in it below.
PLACE_BITS = 33


def sequence_within(df: DataFrame, group_cols: list[str], order_cols: list[str], ranges: int | None = None,
                    out: str = "seq") -> DataFrame:
    """Add ``out``: the 0-based position of each row in its group, ordered by ``order_cols``.

    Any number of ranges works; the default is the session's shuffle partitions.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group_cols, *order_cols]
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_range", F.shiftrightunsigned("_place", PLACE_BITS))
    counts = placed.groupBy("_range", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.select(*[F.col(c).alias(f"_of{c}") for c in ("_range", *group_cols)], "_first", "_offset")
    same = [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in ("_range", *group_cols)]
    position = (F.col("_offset") + F.col("_place") - F.col("_first")).cast("long")
    return placed.join(offsets, same).select(*df.columns, position.alias(out))


def assign_batches(rows: DataFrame, cfg: SyncConfig | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``batch_number`` and ``batch_index`` per (platform, kind).

    Rows are ordered by ``event_id`` then ``event_type`` (binary order) and
    numbered from 0; the cap is the platform's batch size. Every row lands in
    one batch, no batch exceeds its cap, only the last batch may be short.
    """
    cfg = cfg or SyncConfig()
    known = rows.where(F.col("platform").isin(*PLATFORMS) & F.col("kind").isin(CONVERSION, RETRACTION))
    numbered = sequence_within(known, ["platform", "kind"], ["event_id", "event_type"], ranges)
    cap = F.when(F.col("platform") == GOOGLE, F.lit(cfg.google_batch_size)).otherwise(F.lit(cfg.microsoft_batch_size))
    return (
        numbered.withColumn("batch_number", F.floor(F.col("seq") / cap).cast("int"))
        .withColumn("batch_index", F.pmod(F.col("seq"), cap).cast("int"))
        .drop("seq")
    )


def batch_id(run_tag: str) -> F.Column:
    """Stable batch id from the run tag, platform, kind and batch number."""
    return F.concat_ws(":", F.lit(run_tag), F.col("platform"), F.col("kind"),
                       F.format_string("%06d", "batch_number"))


def build_requests(payloads: DataFrame, cfg: SyncConfig | None = None) -> DataFrame:
    """One row per batch: event ids and payloads in batch order, size, platform flags, cap check.

    ``payloads`` has platform, kind, batch_id, batch_index, event_id and
    payload. Batches are capped by construction, so collecting one batch is
    bounded.
    """
    cfg = cfg or SyncConfig()
    grouped = payloads.groupBy("platform", "kind", "batch_id").agg(
        F.array_sort(F.collect_list(F.struct("batch_index", "event_id", "payload"))).alias("items"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    is_google = F.col("platform") == GOOGLE
    cap = F.when(is_google, F.lit(cfg.google_batch_size)).otherwise(F.lit(cfg.microsoft_batch_size))
    return grouped.select(
        "platform", "kind", "batch_id",
        F.transform("items", lambda x: x["event_id"]).alias("event_ids"),
        F.transform("items", lambda x: x["payload"]).alias("payloads"),
        "n_rows",
        F.when(is_google, F.lit(True)).alias("partial_failure"),
        F.when(~is_google, F.lit(True)).alias("continue_on_validation_error"),
        (F.col("n_rows") > cap).alias("over_cap"),
    )


def outbox_requests(outbox: DataFrame, cfg: SyncConfig | None = None) -> DataFrame:
    """Request summary per outbox batch: ordered event ids, size, flags, cap check."""
    rows = outbox.select("platform", "kind", "batch_id", "batch_index", "event_id",
                         F.lit(None).cast("string").alias("payload"))
    return build_requests(rows, cfg).drop("payloads")
