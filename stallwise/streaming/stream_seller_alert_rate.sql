-- uses: hourly_rows
SELECT
    coalesce(seller_name, 'None') AS seller_name,
    date_trunc('hour', order_create_date) - to_hours(hours_back) AS period_start,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (alerts) AS alert_orders,
    alert_orders / order_count AS alert_rate
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM hourly_rows WHERE b2b = 0)
GROUP BY 1, 2
HAVING bool_or(alerts)
