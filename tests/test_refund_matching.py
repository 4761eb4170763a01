"""One-to-one refund matching against a plain loop over random timelines (made up for the test)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from clickback.operators.refunds import match_refunds_one_to_one
from clickback.schemas import LEDGER

T = datetime(2025, 1, 1, tzinfo=timezone.utc)


def matched_in_turn(refunds, originals):
    found, taken = set(), set()
    for time, event, user in sorted(refunds):
        for platform in ("google_ads", "microsoft_ads"):
            free = [o for o in originals if o[2:] == (user, platform) and o[0] <= time and o not in taken]
            if free:
                taken.add(max(free))
                found.add((event, platform, max(free)[1], max(free)[0]))
    return found


def test_matches_equal_those_taken_in_turn(spark):
    rng = random.Random(5)
    # few different times, so that many rows share one, and times hours and days apart
    times = [T + timedelta(minutes=20 * rng.choice([0, 1, 2, 3, 7, 90, 91, 400])) for _ in range(400)]
    originals = {(t, f"o{n:03}", f"u{n % 9}", rng.choice(["google_ads", "microsoft_ads"])) for n, t in enumerate(times[:200])}
    refunds = {(t, f"r{n:03}", f"u{rng.randrange(11)}") for n, t in enumerate(times[200:])}
    ledger = [(e, "trial_start", p, "c", t, 5.0, None, "USD", "sent", None, None, None, u, t, t) for t, e, u, p in originals]
    free = [(*row[:5], 0.0, *row[6:]) for row in ledger[:20]]
    free = [("free" + row[0], *row[1:]) for row in free]
    failed = [("failed" + row[0], *row[1:8], "failed", *row[9:]) for row in ledger[:20]]
    given = [(e, "refund", u, t, -5.0) for t, e, u in refunds]
    frame = spark.createDataFrame(given + given[:30] + [("x", "refund", None, T, -1.0), ("y", "refund", "u1", None, -1.0)],
                                  "event_id string, event_type string, user_id string, conversion_time timestamp, conversion_value double")
    want = matched_in_turn(refunds, originals)
    for hot in (1_000_000, 10):
        rows = match_refunds_one_to_one(frame, spark.createDataFrame(ledger + ledger[:30] + free + failed, LEDGER), hot).collect()
        got = [(r["event_id"], r["platform"], r["original_event_id"], r["original_conversion_time"].replace(tzinfo=timezone.utc)) for r in rows]
        assert len(got) == len(set(got)) and set(got) == want
