-- uses: snapshot_lines
WITH weeks AS (
    SELECT
        coalesce(cat1, 'None') AS cat1,
        sku,
        ln(((sum(unit_price) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100) AS x,
        ln(sum(net_item)) AS y
    FROM snapshot_lines
    WHERE is_fulfilled = 1 AND b2b = 0 AND net_item > 0 AND unit_price > 0
        AND unit_price BETWEEN 0.4 * list_price AND list_price
    GROUP BY 1, 2, date_trunc('week', order_create_date)
),
centered AS (
    SELECT cat1, sku, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM weeks
    WINDOW own AS (PARTITION BY cat1, sku)
    QUALIFY min(x) OVER own < max(x) OVER own
)
SELECT
    cat1,
    count(DISTINCT sku) AS sku_count,
    count(*) AS week_count,
    round(sum(dx * dy) / sum(dx * dx), 6) AS elasticity
FROM centered
GROUP BY cat1
