-- Delivered value per UTC send day and platform, net of retractions; exact repeats once.
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS sent_date, platform,
       COALESCE(SUM(conversion_value) FILTER (WHERE status = 'sent'), 0.0) AS sent_value,
       COALESCE(SUM(conversion_value) FILTER (WHERE status = 'retracted'), 0.0) AS retracted_value,
       COALESCE(SUM(conversion_value) FILTER (WHERE status = 'sent'), 0.0)
         + COALESCE(SUM(conversion_value) FILTER (WHERE status = 'retracted'), 0.0) AS net_value
FROM (SELECT DISTINCT * FROM ad_conversion_log WHERE status IN ('sent', 'retracted'))
GROUP BY ALL
