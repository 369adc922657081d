-- uses: snapshot_lines
WITH kept AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY voucher_code, buyer_id) AS buyer_orders
    FROM snapshot_lines
    WHERE b2b = 0 AND voucher_code IS NOT NULL
)
SELECT
    voucher_code,
    count(*) AS line_count,
    count(*) FILTER (alerts) AS alert_lines,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT buyer_id) AS buyer_count,
    coalesce(max(buyer_orders) FILTER (buyer_id IS NOT NULL), 0) AS max_buyer_orders,
    coalesce(sum(voucher_discount * exchange_rate), 0) AS voucher_cost,
    min(order_create_date) AS first_used,
    max(order_create_date) AS last_used
FROM kept
GROUP BY voucher_code
HAVING bool_or(alerts)
