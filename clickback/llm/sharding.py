"""Reproducible global shuffle into shards whose row counts differ by one at most."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickback.llm.storage import stored

ROUNDS = 4
POSITION_BITS = 33


def numbered(rows: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Rows with a gapless global `row_number` from 0 in the order of `order_by`, and their count.

    Ties are ordered by a hash of the whole row. Only one count per partition leaves the executors.
    """
    given = F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row")
    keys = [*[F.col("row")[c] for c in order_by], F.xxhash64("row")]
    placed = stored(rows.select(given).repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftrightunsigned("place", POSITION_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("part").agg(F.count("*").alias("count"))
    offsets = stored(counts.withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))))
    total = offsets.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    within = F.col("place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    # one row per partition, so small at any input size
    joined = placed.join(F.broadcast(offsets), "part")
    return joined.select("row.*", (F.col("offset") + within).alias("row_number")), total


def permuted(number: Column, total: int, seed: int) -> Column:
    """Position of `number` in a pseudo-random permutation of 0 .. total - 1.

    A Feistel network permutes the pairs of digits to base ceil(sqrt(total)); results past
    the end are fed in again until they fall inside (cycle walking).
    """
    side = isqrt(max(total - 1, 0)) + 1

    def network(value: Column) -> Column:
        high, low = F.floor(value / F.lit(side)).cast("long"), value % side
        for turn in range(ROUNDS):
            high, low = low, (high + F.pmod(F.xxhash64(low, F.lit(seed), F.lit(turn)), F.lit(side))) % side
        return high * side + low

    # Only side ** 2 - total values lie outside, so a walk cannot take more steps; beyond 64 of them, 64 steps
    # in a row outside have a chance below 10 ** -70, and raise_error reports it.
    steps = min(side * side - total, 64)
    value = network(number)
    if steps:
        value = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), value, lambda x, _: F.when(x < total, x).otherwise(network(x)))
        value = F.when(value < total, value).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))
    return value


def shuffle_into_shards(rows: DataFrame, shards: int, order_by: list[str], seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` and `slot` to every row.

    The permuted row number deals the rows out in turn: shard = position mod shards, slot = position div
    shards. Shard sizes differ by one at most and slots have no gaps, whatever the rows hold; nulls and
    repeated rows are numbered like any others. The same rows, seed and count give the same result on any
    cluster. An empty table gives an empty result; input columns with the names of the new ones are replaced.
    """
    rows = rows.drop("row_number", "shard", "slot")
    placed, total = numbered(rows, order_by)
    return (
        placed.withColumn("shard", permuted(F.col("row_number"), total, seed))
        .withColumn("slot", F.floor(F.col("shard") / F.lit(shards)).cast("long"))
        .withColumn("shard", (F.col("shard") % shards).cast("int"))
    )
