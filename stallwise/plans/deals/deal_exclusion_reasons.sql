-- uses: recent_sales, sellable_rows, recent_page_views
WITH passing AS (
    SELECT
        sku,
        coalesce(regexp_replace(cat1, '^[[:space:]()'',]+|[()'',]', '', 'g'), 'None')
            AS category
    FROM recent_sales JOIN sellable_rows USING (sku)
    GROUP BY sku, cat1, cat2, cat3, cat4, product_id, product_name, business_type
    HAVING sum(net_item) > 1 AND sum(net_order) >= 1.5
)
SELECT
    sku,
    CASE
        WHEN row_count IS NULL THEN 'no_recent_sales'
        WHEN sku NOT IN (SELECT sku FROM recent_page_views) THEN 'no_traffic'
        WHEN sku NOT IN (SELECT sku FROM sellable_rows) THEN 'not_sellable'
        WHEN sku NOT IN (SELECT sku FROM passing) THEN 'low_volume'
        WHEN sku NOT IN (
            SELECT sku FROM passing
            WHERE category NOT IN ('Groceries', 'Digital Goods', 'Stationery & Craft', 'Motors')
        ) THEN 'dropped_category'
        ELSE 'ranked'
    END AS outcome,
    coalesce(row_count, 0) AS recent_rows
FROM (SELECT DISTINCT sku FROM trade_daily WHERE ds = '20240314')
LEFT JOIN (SELECT sku, count(*) AS row_count FROM recent_sales GROUP BY sku) USING (sku)
