-- Ten most frequent error texts per platform.
SELECT platform, CAST(rank AS INTEGER) AS rank, error_message, n FROM (
    SELECT platform, error_message, n,
           ROW_NUMBER() OVER (PARTITION BY platform ORDER BY n DESC, error_message) AS rank
    FROM (SELECT platform, error_message, COUNT(*) AS n
          FROM ad_conversion_log WHERE status = 'failed' AND error_message IS NOT NULL
          GROUP BY ALL))
WHERE rank <= 10
