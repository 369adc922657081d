SELECT
    line_id, order_id, sku, fulfillment_create_date, paid_price, nmv, net_item, is_fulfilled,
    min(loaded_at) OVER (PARTITION BY line_id) AS first_loaded_at,
    loaded_at AS last_loaded_at
FROM trade_hourly
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
