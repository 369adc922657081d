SELECT
    date_trunc('hour', order_create_date) AS hour_start,
    coalesce(cat1, 'None') AS cat1,
    count(*) AS line_count,
    coalesce(sum(gmv * exchange_rate), 0) AS gmv
FROM (
    SELECT DISTINCT line_id, order_create_date, cat1, gmv, exchange_rate
    FROM trade_hourly
    WHERE b2b = 0 AND loaded_at <= order_create_date + INTERVAL 48 HOUR
)
GROUP BY 1, 2
