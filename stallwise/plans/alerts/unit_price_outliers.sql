-- uses: snapshot_lines
SELECT
    line_id, order_id, sku, order_create_date, unit_price,
    median(unit_price::DECIMAL(19, 3)) OVER (PARTITION BY sku) AS median_price,
    count(*) OVER (PARTITION BY sku) AS sku_lines,
    unit_price::DOUBLE / median_price AS price_ratio
FROM snapshot_lines
WHERE b2b = 0 AND unit_price > 0
QUALIFY unit_price < 0.4 * median_price
