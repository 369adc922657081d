-- The distinct alert rows of all days, with their raw text.
-- uses: hourly_rows
SELECT DISTINCT
    order_create_date::DATE AS order_day, sku, product_name, cat1, cat2, cat3, promotion_amount,
    unit_price, paid_price, list_price, voucher_discount, platform_discount,
    seller_collectible_discount, platform_collectible_discount, cart_rule_discount, order_id,
    bundle_discount, seller_name, is_fulfilled, voucher_code
FROM hourly_rows
WHERE alerts
