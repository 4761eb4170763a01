-- Events sent more than once to the same platform.
SELECT event_id, platform, COUNT(*) AS sent_rows, COUNT(DISTINCT sent_at) AS distinct_runs,
       MIN(sent_at) AS first_sent_at, MAX(sent_at) AS last_sent_at
FROM ad_conversion_log WHERE status = 'sent'
GROUP BY ALL HAVING COUNT(*) > 1
