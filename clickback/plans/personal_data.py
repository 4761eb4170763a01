"""Which personal data went to which ad platform, and how a deleted account leaves the ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickback.config import GOOGLE, MICROSOFT, REFUND, SyncConfig
from clickback.functions.identity import country_code, hash_email, hash_name
from clickback.functions.text import clean
from clickback.operators.joins import broadcast_if_small
from clickback.plans.common import open_run
from clickback.schemas import LEDGER_COLUMNS
from clickback.session import checkpoint_root, new_work_dir
from clickback.sources.ledger import append_ledger, ensure_ledger, read_ledger


def shared_fields(users: DataFrame) -> DataFrame:
    """Per user and ad platform the personal fields that a conversion carries: user_id, platform, field.

    Google gets the hashed email, hashed names and, if a name is there, the address;
    Microsoft gets the hashed email alone.
    """
    named = hash_name("first_name").isNotNull() | hash_name("last_name").isNotNull()
    given = {
        "email": hash_email("email").isNotNull(),
        "first_name": hash_name("first_name").isNotNull(),
        "last_name": hash_name("last_name").isNotNull(),
        "city": named & clean("city").isNotNull(),
        "state": named & clean("state").isNotNull(),
        "country": named & country_code("country").isNotNull(),
        "zip_code": named & clean("zip_code").isNotNull(),
    }
    per_user = users.groupBy("user_id").agg(*[F.max(there).alias(field) for field, there in given.items()])
    shares = [(GOOGLE, field) for field in given] + [(MICROSOFT, "email")]
    pairs = F.array(*[F.when(F.col(field), F.struct(F.lit(platform).alias("platform"), F.lit(field).alias("field")))
                      for platform, field in shares])
    return per_user.select("user_id", F.inline(F.array_compact(pairs)))


def personal_data_disclosures(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """Per user, ad platform and personal field: in how many conversions it was sent, and when first and last.

    Failed attempts count, as they carried the data too. The data itself is not in the result.
    """
    src, _ = open_run(spark, source_dir, config, clock=False)
    sent = src.ledger.where((F.col("event_type") != REFUND) & F.col("user_id").isNotNull()).groupBy("user_id", "platform").agg(
        F.count_distinct("event_id").alias("conversions"), F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"))
    return sent.join(shared_fields(src.dim_users), ["user_id", "platform"]).select(
        "user_id", "platform", "field", "conversions", "first_sent_at", "last_sent_at")


@dataclass
class Erasure:
    """The ledger without the deleted accounts, and how many accounts and rows were erased."""

    ledger: DataFrame
    accounts: int
    rows: int


def erase_accounts(spark: SparkSession, ledger: DataFrame, users: DataFrame, location: str) -> Erasure:
    """Write a ledger to a new place without the ids of accounts that are no longer among the users.

    Their rows stay, so that no conversion is sent again, but lose user_id and
    click_id. The old ledger is only read: a stop loses nothing, and once the new
    one is in use, its owner removes the old files. Erase between runs, as the new
    ledger no longer tells which run wrote a row.
    """
    checkpoint_root(spark)
    if ensure_ledger(spark, location)["row_count"]:
        raise ValueError(f"{location} holds a ledger already; erase into a new place")
    known = users.select("user_id").distinct()
    deleted = ledger.select("user_id").where("user_id is not null").distinct().join(known, "user_id", "left_anti").checkpoint()
    marked = ledger.join(broadcast_if_small(deleted.withColumn("deleted", F.lit(True))), "user_id", "left")
    kept = {c: F.when(F.col("deleted").isNull(), F.col(c)).alias(c) for c in ("user_id", "click_id")}
    append_ledger(marked.select(*[kept.get(c, F.col(c)) for c in LEDGER_COLUMNS]), location, "erased")
    rows = ledger.join(broadcast_if_small(deleted), "user_id", "left_semi").count()
    return Erasure(read_ledger(spark, location), deleted.count(), rows)


def erase_deleted_accounts(spark: SparkSession, source_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """The whole ledger without the user and click ids of accounts that the user table no longer has."""
    src, _ = open_run(spark, source_dir, config, clock=False)
    return erase_accounts(spark, src.ledger, src.dim_users, f"{new_work_dir(spark, 'erasure')}/ad_conversion_log").ledger
