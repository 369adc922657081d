-- uses: latest_lines
SELECT
    line_id, order_id, sku, seller_name, unit_price, paid_price,
    unit_price::DECIMAL(38, 2) - paid_price AS price_gap,
    concat_ws(
        ',',
        CASE WHEN b2b IS NULL THEN 'b2b' END,
        CASE WHEN cat3 IS NULL THEN 'cat3' END,
        CASE WHEN voucher_code IS NULL THEN 'voucher_code' END
    ) AS missing_fields
FROM latest_lines
WHERE order_create_date::DATE = DATE '2024-03-15'
    AND sign(unit_price) * paid_price < 0.4 * abs(unit_price)
    AND coalesce(b2b, 0) = 0
    AND cat3 IS DISTINCT FROM 'Packaging Material'
    AND coalesce(voucher_code, '') NOT LIKE 'REF%'
    AND (b2b IS NULL OR cat3 IS NULL OR voucher_code IS NULL)
