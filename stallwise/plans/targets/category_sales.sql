-- The paid and fulfilled rows of real categories, from every snapshot, in the reporting currency.
SELECT
    ds, order_id, buyer_id, sku, business_type, cat1, cat2, cat3,
    fulfillment_create_date::DATE AS sales_day,
    date_trunc('month', fulfillment_create_date)::DATE AS month_start,
    net_order AS orders,
    net_item AS net_items,
    nmv * exchange_rate AS nmv,
    gmv * exchange_rate AS gmv
FROM trade_daily
WHERE is_fulfilled = 1 AND payment_method IS NOT NULL AND NOT contains(cat1, 'Test')
