-- The deal candidates of the as-of day ('new'), of the day before ('old'), and of two weeks ago
-- as the latest snapshot tells them ('past').
-- uses: sellable_rows, campaign_offers
WITH days(side, ds, sales_from, sales_until, traffic_from, traffic_to) AS (
    VALUES
        ('new', '20240314', TIMESTAMP '2024-01-15', NULL, '20240308', NULL),
        ('old', '20240313', TIMESTAMP '2024-01-14', NULL, '20240307', '20240314'),
        ('past', '20240314', TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-01', '20240223', '20240229')
),
views AS (
    SELECT side, sku, sum(page_views)::BIGINT AS page_views
    FROM sku_traffic_daily AS traffic
    JOIN days ON traffic.ds >= traffic_from AND coalesce(traffic.ds <= traffic_to, true)
    GROUP BY ALL
),
listings AS (
    SELECT
        side, cat1, cat2, cat3, cat4, sku, product_id, product_name, business_type,
        round(sum(net_order))::BIGINT AS orders,
        sum(net_item) AS items_sold,
        round(sum(nmv * exchange_rate), 2) AS nmv,
        round(sum(gmv * exchange_rate), 2) AS gmv,
        round(sum(cart_rule_discount * exchange_rate), 2) AS cart,
        round(sum(voucher_discount * exchange_rate), 2) AS coupon
    FROM trade_daily
    JOIN days USING (ds)
    JOIN sellable_rows USING (sku)
    WHERE is_fulfilled = 1 AND b2b = 0 AND fulfillment_create_date >= sales_from
        AND coalesce(fulfillment_create_date < sales_until, true)
    GROUP BY ALL
)
SELECT
    side,
    coalesce(regexp_replace(campaign_name, '^[[:space:]()'',]+|[()'',]', '', 'g'), 'NOT IN BOWL')
        AS campaign_name,
    coalesce(campaign_price::VARCHAR, 'NOT IN BOWL') AS campaign_price,
    coalesce(regexp_replace(cat1, '^[[:space:]()'',]+|[()'',]', '', 'g'), 'None') AS cat1,
    coalesce(regexp_replace(cat2, '^[[:space:]()'',]+|[()'',]', '', 'g'), 'None') AS cat2,
    coalesce(regexp_replace(cat3, '^[[:space:]()'',]+|[()'',]', '', 'g'), 'None') AS cat3,
    coalesce(regexp_replace(cat4, '^[[:space:]()'',]+|[()'',]', '', 'g'), 'None') AS cat4,
    regexp_replace(sku, '^[[:space:]()'',]+|[()'',]', '', 'g') AS sku,
    regexp_replace(product_id, '^[[:space:]()'',]+|[()'',]', '', 'g') AS product_id,
    regexp_replace(product_name, '^[[:space:]()'',]+|[()'',]', '', 'g') AS product_name,
    regexp_replace(business_type, '^[[:space:]()'',]+|[()'',]', '', 'g') AS business_type,
    orders, items_sold, nmv, gmv, cart, coupon, page_views,
    items_sold::DOUBLE / nullif(page_views, 0) AS cr
FROM listings
JOIN views USING (side, sku)
LEFT JOIN campaign_offers USING (sku)
WHERE orders > 1 AND items_sold > 1
