-- Ledger rows of the day before the run of 2026-01-01 00:00 UTC by status, platform and type.
SELECT status, platform, event_type, COUNT(*) AS n
FROM ad_conversion_log
WHERE sent_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00'
GROUP BY ALL ORDER BY status, platform, event_type
