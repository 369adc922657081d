-- uses: recent_sales
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS orders
    FROM (SELECT DISTINCT order_id, sku FROM recent_sales)
)
SELECT
    a.sku AS sku_a,
    b.sku AS sku_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) / a.orders AS confidence_ab,
    count(*) / b.orders AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.orders * b.orders) AS lift
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders
HAVING count(*) >= 2
