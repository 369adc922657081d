SELECT
    line_id, order_id, sku, order_create_date, fulfillment_create_date, paid_price, nmv, net_item,
    is_fulfilled,
    CASE
        WHEN count(loaded_at) OVER line = 0 THEN 'keep'
        WHEN count(both_sources.ds) OVER line = 0 THEN 'insert'
        ELSE 'update'
    END AS merge_action,
    '20240315' AS ds
FROM (
    SELECT * FROM trade_daily WHERE ds = '20240314'
    UNION ALL BY NAME
    SELECT * FROM trade_hourly WHERE loaded_at >= TIMESTAMP '2024-03-15'
) AS both_sources
WINDOW line AS (PARTITION BY line_id)
QUALIFY row_number() OVER (line ORDER BY loaded_at DESC NULLS LAST) = 1
