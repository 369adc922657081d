-- uses: latest_lines
WITH kept AS (
    SELECT * REPLACE (coalesce(seller_name, 'None') AS seller_name)
    FROM latest_lines
    WHERE order_create_date::DATE = DATE '2024-03-15' AND b2b = 0
),
sellers AS (
    SELECT
        seller_name,
        count(*) AS line_count,
        count(*) FILTER (alerts) AS alert_lines,
        count(DISTINCT order_id) FILTER (alerts) AS alert_orders,
        alert_lines / line_count AS alert_rate,
        coalesce(sum((unit_price - paid_price) * exchange_rate) FILTER (alerts), 0) AS price_gap
    FROM kept
    GROUP BY seller_name
),
top_vouchers AS (
    SELECT seller_name, voucher_code AS top_voucher
    FROM kept
    WHERE alerts
    GROUP BY seller_name, voucher_code
    QUALIFY row_number() OVER (PARTITION BY seller_name ORDER BY count(*) DESC, voucher_code) = 1
)
SELECT *, rank() OVER (ORDER BY price_gap DESC) AS gap_rank
FROM sellers
JOIN top_vouchers USING (seller_name)
