"""Shared plumbing of the ``(spark, source_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickback.config import SyncConfig
from clickback.sources.tables import Sources, load_sources, resolve_clock


def open_run(spark: SparkSession, source_dir: str, config: SyncConfig | None = None,
             clock: bool = True) -> tuple[Sources, SyncConfig]:
    """Sources of ``source_dir`` and the run options, with the clock resolved if needed."""
    src = load_sources(spark, source_dir)
    cfg = config or SyncConfig()
    if clock:
        cfg = resolve_clock(src, cfg)
    return src, cfg


def labels(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A tiny fixed label table (platform or family names) for zero-filled reports."""
    return spark.createDataFrame(rows, schema)


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.fillna(0, subset=columns)


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])
