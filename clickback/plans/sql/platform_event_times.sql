-- Payment times as Google UTC text and Microsoft epoch seconds (floor).
SELECT payment_id, strftime(timezone('UTC', payment_at), '%Y-%m-%d %H:%M:%S') || '+00:00' AS google_time,
       CAST(floor(epoch_us(payment_at) / 1000000) AS BIGINT) AS microsoft_epoch
FROM payments
