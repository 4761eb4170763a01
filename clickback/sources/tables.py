"""Read source tables by name with their declared schemas.

Every reader checks the stored schema against the declared one before the
scan is planned: a missing column or an incompatible type fails the job
instead of silently turning into nulls. Column selection happens in the
scan, so Parquet reads only the columns a plan uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegerType, LongType, StructType

from clickback import schemas
from clickback.config import SyncConfig

TABLE_SCHEMAS: dict[str, StructType] = {
    "trials": schemas.TRIALS,
    "payments": schemas.PAYMENTS,
    "dim_users": schemas.DIM_USERS,
    "dim_attribution": schemas.DIM_ATTRIBUTION,
    "ad_conversion_log": schemas.LEDGER,
    "conversion_action_names": schemas.ACTION_NAMES,
    "google_action_catalog": schemas.ACTION_CATALOG,
    "delivery_outbox": schemas.OUTBOX,
    "delivery_responses": schemas.RESPONSES,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _compatible(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, DoubleType) and isinstance(stored, (DecimalType, IntegerType, LongType)):
        return True
    if isinstance(declared, LongType) and isinstance(stored, IntegerType):
        return True
    if isinstance(declared, IntegerType) and isinstance(stored, LongType):
        return False
    return False


def conform(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Select the declared columns, failing on missing or mistyped ones."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _compatible(stored[f.name], f.dataType):
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table and conform it to its declared schema."""
    declared = TABLE_SCHEMAS[name]
    return conform(spark.read.format(fmt).load(path), declared, name)


@dataclass
class Sources:
    """Lazily read source tables of one warehouse location.

    ``locations`` maps table names to paths. Tables are read (and their schemas
    checked) on first use only, so a job touches only what it needs.
    """

    spark: SparkSession
    locations: dict[str, str]
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in self.locations:
                raise KeyError(f"no location for table {name}")
            self._cache[name] = read_table(self.spark, self.locations[name], name, self.fmt)
        return self._cache[name]

    def has(self, name: str) -> bool:
        """Whether the table is configured and present (already read, or its path exists)."""
        if name in self._cache:
            return True
        if name not in self.locations:
            return False
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.locations[name])
        return bool(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path))

    @property
    def trials(self) -> DataFrame:
        return self.table("trials")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def dim_users(self) -> DataFrame:
        return self.table("dim_users")

    @property
    def dim_attribution(self) -> DataFrame:
        return self.table("dim_attribution")

    @property
    def ledger(self) -> DataFrame:
        return self.table("ad_conversion_log")

    @property
    def action_names(self) -> DataFrame:
        return self.table("conversion_action_names")

    @property
    def action_catalog(self) -> DataFrame:
        return self.table("google_action_catalog")

    @property
    def outbox(self) -> DataFrame:
        return self.table("delivery_outbox")

    @property
    def responses(self) -> DataFrame:
        return self.table("delivery_responses")

    def with_frames(self, **frames: DataFrame) -> "Sources":
        """A copy in which the named tables are the given DataFrames."""
        return Sources(self.spark, dict(self.locations), self.fmt, {**self._cache, **frames})

    def with_ledger(self, ledger: DataFrame) -> "Sources":
        """A copy whose ledger is the given DataFrame (e.g. a ledger store read back)."""
        return self.with_frames(ad_conversion_log=ledger)

    def with_table(self, name: str, path: str) -> "Sources":
        """A copy that reads ``name`` from another location."""
        locations = dict(self.locations)
        locations[name] = path
        return Sources(self.spark, locations, self.fmt)


def scan_sources(spark: SparkSession, locations: dict[str, str], fmt: str = "parquet") -> Sources:
    """Sources at explicit locations (tables may live in different places).

    Unknown table names are rejected; each table is read with its declared
    schema on first use.
    """
    unknown = sorted(set(locations) - set(TABLE_SCHEMAS))
    if unknown:
        raise KeyError(f"unknown tables: {unknown}")
    return Sources(spark, dict(locations), fmt)


def load_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Sources:
    """Sources laid out as ``<source_dir>/<table>.<fmt>``."""
    base = source_dir.rstrip("/")
    return Sources(spark, {name: f"{base}/{name}.{fmt}" for name in TABLE_SCHEMAS}, fmt)


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


_CLOCKS: dict[tuple, datetime] = {}


def _version(spark: SparkSession, location: str) -> int:
    """Modification time of a table's path: changes when files are added or replaced."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(path).getModificationTime()) if fs.exists(path) else -1


def data_clock(src: Sources) -> datetime:
    """The UTC midnight after the latest fact load.

    One aggregate over the ``ingested_at`` columns of trials and payments,
    used as the run clock when none is given, so replays are deterministic.
    The result is remembered per application, table paths and their
    modification times, so a session pays the scan once per data version.
    """
    spark = src.spark
    key = None
    if type(src) is Sources and all(n in src.locations for n in ("trials", "payments")):
        key = (spark.sparkContext.applicationId,
               *[(src.locations[n], _version(spark, src.locations[n])) for n in ("trials", "payments")])
        if key in _CLOCKS:
            return _CLOCKS[key]
    loads = (src.trials.select(F.col("ingested_at").alias("t"))
             .unionByName(src.payments.select(F.col("ingested_at").alias("t"))))
    row = loads.agg(F.unix_micros(F.max("t")).alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("cannot derive the run clock: no fact rows with ingested_at")
    latest = _EPOCH + timedelta(microseconds=row["m"])
    clock = datetime(latest.year, latest.month, latest.day, tzinfo=timezone.utc) + timedelta(days=1)
    if key is not None:
        _CLOCKS[key] = clock
    return clock


def resolve_clock(src: Sources, cfg: SyncConfig | None = None) -> SyncConfig:
    """``cfg`` with ``as_of`` filled in from the data when it is unset."""
    cfg = cfg or SyncConfig()
    if cfg.as_of is not None:
        return cfg
    return cfg.with_as_of(data_clock(src))
