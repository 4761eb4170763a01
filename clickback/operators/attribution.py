"""Attach click ids and personal data, route events to platforms, resolve actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.config import GOOGLE, MICROSOFT
from clickback.operators.joins import HOT_KEY_ROWS, broadcast_if_small, hot_keys, split_skewed_join
from clickback.schemas import PERSONAL_COLUMNS


def enrich_events(events: DataFrame, users: DataFrame, attribution: DataFrame,
                  personal: bool = True, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Left-join both user dimensions on the event's ``user_id``.

    A user repeated in a dimension multiplies the event, and a user missing
    from one dimension can still qualify through the other. Dimensions are
    user-sized, so the join is left to adaptive execution (sort-merge with
    skew splitting, broadcast only when measured small). Accounts with at
    least ``hot_key_rows`` events are joined apart (see ``split_skewed_join``).
    With ``personal`` off the personal columns are not read at all.
    """
    user_cols = ["user_id", "conversion_gclid", "conversion_msclkid"] + (PERSONAL_COLUMNS if personal else [])
    u = users.select(*user_cols)
    a = attribution.select("user_id", "first_touch_gclid", "first_touch_msclkid")
    hot = hot_keys(events, "user_id", hot_key_rows)
    with_users = split_skewed_join(events, u, "user_id", "left", hot=hot)
    return split_skewed_join(with_users, a, "user_id", "left", hot=hot)


def resolve_click_ids(enriched: DataFrame) -> DataFrame:
    """Per platform the conversion-time click id, else the first-touch one.

    Keeps rows with at least one non-null id; an empty string counts as present.
    """
    return (
        enriched
        .withColumn("gclid", F.coalesce("conversion_gclid", "first_touch_gclid"))
        .withColumn("msclkid", F.coalesce("conversion_msclkid", "first_touch_msclkid"))
        .where(F.col("gclid").isNotNull() | F.col("msclkid").isNotNull())
    )


def route_by_platform(events: DataFrame, keep: list[str]) -> DataFrame:
    """One row per platform whose click id is non-null and not ''.

    An event with both ids goes to both platforms; white-space-only ids are
    routed. ``keep`` lists the event columns carried along.
    """
    pairs = F.array(
        F.struct(F.lit(GOOGLE).alias("platform"), F.col("gclid").alias("click_id")),
        F.struct(F.lit(MICROSOFT).alias("platform"), F.col("msclkid").alias("click_id")),
    )
    return (
        events.select(*keep, F.inline(pairs))
        .where(F.col("click_id").isNotNull() & (F.col("click_id") != ""))
    )


def route_refunds(matches: DataFrame) -> DataFrame:
    """A refund goes to the platform of its matched original; other values drop."""
    return matches.where(F.col("platform").isin(GOOGLE, MICROSOFT))


def resolve_actions(pairs: DataFrame, action_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``action_name``, Google ``resource_name`` and a ``resolved`` flag.

    The action name comes from the name table by (platform, event_type); a
    Google name maps to the least resource name carrying it. Rows that cannot
    resolve stay, flagged, so they can be held back and reported. Both lookup
    tables are checked for size before they are broadcast.
    """
    names = action_names.groupBy("platform", "event_type").agg(F.min("action_name").alias("action_name"))
    resources = catalog.groupBy(F.col("name").alias("action_name")).agg(F.min("resource_name").alias("resource_name"))
    out = (
        pairs.join(broadcast_if_small(names), ["platform", "event_type"], "left")
        .join(broadcast_if_small(resources.withColumn("platform", F.lit(GOOGLE))),
              ["platform", "action_name"], "left")
    )
    resolved = F.when(F.col("platform") == GOOGLE, F.col("resource_name").isNotNull()) \
        .otherwise(F.col("action_name").isNotNull())
    return out.withColumn("resolved", resolved)


def gate_personal_data(routed: DataFrame, enhanced: bool = True) -> DataFrame:
    """Keep only the personal fields a platform receives.

    Google gets email, names and address parts; Microsoft only the email;
    with ``enhanced`` off neither gets any. Withheld fields become typed nulls.
    """
    out = routed
    for c in PERSONAL_COLUMNS:
        if c not in routed.columns:
            continue
        allowed = F.lit(enhanced) & ((F.col("platform") == GOOGLE) | F.lit(c == "email"))
        out = out.withColumn(c, F.when(allowed, F.col(c)).otherwise(F.lit(None).cast("string")))
    return out
