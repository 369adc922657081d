-- uses: distinct_alerts
SELECT * EXCLUDE (order_day) REPLACE (
    regexp_replace(sku, '^[[:space:]()'',]+|[()'',]', '', 'g') AS sku,
    regexp_replace(product_name, '^[[:space:]()'',]+|[()'',]', '', 'g') AS product_name,
    regexp_replace(cat1, '^[[:space:]()'',]+|[()'',]', '', 'g') AS cat1,
    regexp_replace(cat2, '^[[:space:]()'',]+|[()'',]', '', 'g') AS cat2,
    regexp_replace(cat3, '^[[:space:]()'',]+|[()'',]', '', 'g') AS cat3,
    regexp_replace(seller_name, '^[[:space:]()'',]+|[()'',]', '', 'g') AS seller_name,
    regexp_replace(voucher_code, '^[[:space:]()'',]+|[()'',]', '', 'g') AS voucher_code
)
FROM distinct_alerts
WHERE order_day = DATE '2024-03-15'
