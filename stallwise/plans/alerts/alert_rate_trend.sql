-- uses: latest_lines
WITH kept AS (
    SELECT coalesce(cat1, 'None') AS cat1, order_create_date::DATE AS order_day, alerts
    FROM latest_lines
    WHERE b2b = 0 AND order_day BETWEEN DATE '2024-02-15' AND DATE '2024-03-15'
),
daily AS (
    SELECT cat1, order_day, count(alerts) AS line_count, count(*) FILTER (alerts) AS alert_lines
    FROM (
        SELECT cat1, DATE '2024-02-15' + unnest(range(30))::INT AS order_day
        FROM (SELECT DISTINCT cat1 FROM kept)
    )
    LEFT JOIN kept USING (cat1, order_day)
    GROUP BY cat1, order_day
)
SELECT *,
    alert_lines / nullif(line_count, 0) AS alert_rate,
    sum(alert_lines) OVER earlier / nullif(sum(line_count) OVER earlier, 0) AS baseline_rate,
    alert_rate / nullif(baseline_rate, 0) AS lift
FROM daily
WINDOW earlier AS (PARTITION BY cat1 ORDER BY order_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
