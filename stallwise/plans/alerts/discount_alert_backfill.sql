-- uses: distinct_alerts
SELECT
    strftime(order_day, '%Y%m%d') AS run_date,
    count(order_id) AS alert_rows,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(paid_price), 0) AS paid_total
FROM (SELECT DATE '2024-02-15' + n::INT AS order_day FROM range(30) AS days(n))
LEFT JOIN distinct_alerts USING (order_day)
GROUP BY order_day
