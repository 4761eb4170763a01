-- Held-back conversions per day, with the length of the unbroken series of run days up to it.
WITH days AS (
    SELECT day, count(*) OVER (ORDER BY day) AS nr FROM (SELECT DISTINCT CAST(run_at AS DATE) AS day FROM run_history)
), held AS (
    SELECT DISTINCT CAST(run_at AS DATE) AS day, platform, event_type, event_id FROM run_history
    WHERE CASE platform WHEN 'google_ads' THEN resource_name IS NULL WHEN 'microsoft_ads' THEN action_name IS NULL END
), kinds AS (
    SELECT DISTINCT nr, platform, event_type FROM held JOIN days USING (day)
)
SELECT h.day, h.platform, h.event_type, count(*) AS held_back,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM held e WHERE e.event_id = h.event_id AND e.platform = h.platform AND e.event_type = h.event_type
           AND e.day < h.day)) AS newly_held,
       max(d.nr) - coalesce((SELECT max(g.nr) FROM days g WHERE g.nr < max(d.nr) AND NOT EXISTS (
           SELECT 1 FROM kinds k WHERE k.nr = g.nr AND k.platform = h.platform AND k.event_type = h.event_type)), 0) AS days_in_a_row
FROM held h JOIN days d USING (day)
GROUP BY h.day, h.platform, h.event_type
