-- uses: recent_sales, sellable_rows, recent_page_views
WITH sums AS (
    SELECT
        sku,
        coalesce(sum(net_order), 0) AS orders,
        coalesce(sum(net_item), 0) AS items_sold,
        coalesce(sum(nmv * exchange_rate), 0) AS nmv,
        coalesce(sum(gmv * exchange_rate), 0) AS gmv,
        coalesce(sum(cart_rule_discount * exchange_rate), 0) AS cart,
        coalesce(sum(voucher_discount * exchange_rate), 0) AS coupon,
        coalesce(max(page_views), 0) AS page_views
    FROM (SELECT DISTINCT * FROM recent_sales)
    LEFT JOIN recent_page_views USING (sku)
    WHERE sku IN (SELECT sku FROM sellable_rows)
    GROUP BY sku
)
SELECT *,
    items_sold::DOUBLE / nullif(page_views, 0) AS cr,
    nmv::DOUBLE / nullif(items_sold, 0) AS aiv,
    nmv::DOUBLE / nullif(orders, 0) AS aov,
    nmv::DOUBLE / nullif(gmv, 0) AS g2n
FROM sums
