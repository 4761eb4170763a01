"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    Lookup tables (action names, catalogs) are small by design but nothing
    guarantees it, so the size is measured first; beyond ``max_rows`` the join
    stays a shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A key with at least this many rows on the fact side is joined separately.
HOT_KEY_ROWS = 1_000_000
# At most this many hot keys are split out; beyond it adaptive skew splitting handles the rest.
MAX_HOT_KEYS = 10_000


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Keys holding at least ``min_rows`` rows (exact counts, partially aggregated map-side).

    At most ``total_rows / min_rows`` keys qualify, and the list is capped at
    ``MAX_HOT_KEYS``, so collecting it is bounded.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") >= min_rows).select(key).limit(MAX_HOT_KEYS).collect()]


def split_skewed_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                      min_rows: int = HOT_KEY_ROWS, hot: list | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot fact keys joined apart from the rest.

    Rows of hot keys are joined against only those keys' dimension rows,
    broadcast after a size check, so no single task receives a hot key's
    rows; all other keys take the ordinary shuffle join. The result equals
    the plain join. ``hot`` reuses a key list found earlier for the same rows.
    """
    hot = hot_keys(fact, key, min_rows) if hot is None else hot
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    cold = fact.where(~is_hot).join(dim.where(~is_hot), key, how)
    warm = fact.where(is_hot).join(broadcast_if_small(dim.where(is_hot)), key, how)
    return cold.unionByName(warm)
