-- uses: hourly_rows
WITH sheet_rows AS (
    SELECT
        regexp_replace(
            COLUMNS('^(sku|product_name|cat[123]|seller_name|voucher_code)$'),
            '^[[:space:]()'',]+|[()'',]', '', 'g'
        ) AS '\0',
        COLUMNS('_(amount|price|discount)$'),
        order_id, is_fulfilled, loaded_at
    FROM hourly_rows
    WHERE alerts AND order_create_date::DATE = DATE '2024-03-15'
)
SELECT
    sku, product_name, cat1, cat2, cat3, promotion_amount, unit_price, paid_price, list_price,
    voucher_discount, platform_discount, seller_collectible_discount,
    platform_collectible_discount, cart_rule_discount, order_id, bundle_discount, seller_name,
    max(is_fulfilled) AS is_fulfilled, voucher_code
FROM sheet_rows
GROUP BY ALL
HAVING min(loaded_at) > TIMESTAMP '2024-03-15 12:00:00'
