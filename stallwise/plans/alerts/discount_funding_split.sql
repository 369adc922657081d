-- uses: snapshot_lines
WITH long AS (
    SELECT
        coalesce(cat1, 'None') AS cat1,
        date_trunc('month', order_create_date)::DATE AS order_month,
        discount_kind,
        discount,
        exchange_rate,
        count(*) FILTER (discount <> 0) OVER (PARTITION BY line_id) AS kinds_on_line
    FROM snapshot_lines
    UNPIVOT INCLUDE NULLS (
        discount FOR discount_kind IN (
            voucher_discount, platform_discount, seller_collectible_discount,
            platform_collectible_discount, cart_rule_discount, bundle_discount
        )
    )
    WHERE is_fulfilled = 1 AND b2b = 0
),
sums AS (
    SELECT
        cat1, order_month, discount_kind,
        count(*) FILTER (discount <> 0) AS line_count,
        count(*) FILTER (discount <> 0 AND kinds_on_line > 1) AS stacked_lines,
        coalesce(sum(discount * exchange_rate), 0) AS amount
    FROM long
    GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY cat1, order_month), 0) AS amount_share
FROM sums
