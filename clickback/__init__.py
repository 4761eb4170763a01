"""clickback: offline ad-conversion delivery as Spark DataFrame jobs.

The package selects trial starts and payments that still have to be reported
to Google Ads and Microsoft Ads, attaches click ids and hashed personal data,
skips what the append-only delivery ledger shows as sent or out of retries,
matches refunds to earlier sends, shapes and batches platform payloads,
reconciles platform answers back into the ledger and reports on all of it.

Layout:

* ``sources``   - table readers with declared schemas, the ledger store.
* ``functions`` - column expressions (hashing, text, time rendering).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs taking ``(spark, source_dir)`` and the daily run.
* ``streaming`` - Structured Streaming entry points.
"""

from clickback.config import SyncConfig

__all__ = ["SyncConfig"]
