-- The retail rows of the latest snapshot that were fulfilled in the last 60 days, repeats included.
SELECT *
FROM trade_daily
WHERE ds = '20240314' AND is_fulfilled = 1 AND b2b = 0
    AND fulfillment_create_date >= TIMESTAMP '2024-01-15'
