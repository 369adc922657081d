-- uses: latest_lines
WITH verdicts AS (
    SELECT line_id, arg_max(is_abuse, reviewed_at) AS verdict
    FROM discount_reviews
    WHERE is_abuse IN (0, 1)
    GROUP BY line_id
)
SELECT
    date_trunc('week', order_create_date)::DATE AS week_start,
    coalesce(cat1, 'None') AS cat1,
    count(*) FILTER (alerts) AS alert_lines,
    count(*) FILTER (alerts AND verdict = 1) AS confirmed_alerts,
    count(*) FILTER (alerts AND verdict = 0) AS false_alerts,
    count(*) FILTER (NOT alerts AND verdict = 1) AS missed_abuse,
    coalesce(sum((unit_price - paid_price) * exchange_rate) FILTER (NOT alerts AND verdict = 1), 0)
        AS missed_gap,
    confirmed_alerts / nullif(confirmed_alerts + false_alerts, 0) AS alert_precision,
    confirmed_alerts / nullif(confirmed_alerts + missed_abuse, 0) AS reviewed_recall
FROM latest_lines LEFT JOIN verdicts USING (line_id)
GROUP BY 1, 2
