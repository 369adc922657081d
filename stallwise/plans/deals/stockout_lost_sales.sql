-- uses: snapshot_lines
WITH calendar AS (
    SELECT sku, DATE '2024-01-15' + unnest(range(60))::INT AS day
    FROM (SELECT DISTINCT sku FROM sku_stock_daily)
),
levels AS (
    SELECT calendar.sku, day, opening_stock
    FROM calendar
    ASOF JOIN (SELECT DISTINCT * FROM sku_stock_daily WHERE opening_stock IS NOT NULL) AS stock
        ON calendar.sku = stock.sku AND strftime(day, '%Y%m%d') >= stock.ds
),
stocked AS (
    SELECT
        sku,
        count(DISTINCT day) AS stocked_days,
        coalesce(sum(net_item), 0) AS items,
        coalesce(sum(nmv * exchange_rate), 0) AS nmv
    FROM levels LEFT JOIN (
        SELECT *, order_create_date::DATE AS day FROM snapshot_lines
        WHERE is_fulfilled = 1 AND b2b = 0
    ) USING (sku, day)
    WHERE opening_stock > 0
    GROUP BY sku
),
spells AS (
    SELECT sku, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS out_days
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY sku ORDER BY day)::INT AS spell
        FROM levels
        WHERE opening_stock <= 0
    )
    GROUP BY sku, spell
)
SELECT
    spells.*,
    coalesce(stocked.stocked_days, 0)::INT AS stocked_days,
    items::DOUBLE * out_days / stocked.stocked_days AS lost_items,
    nmv::DOUBLE * out_days / stocked.stocked_days AS lost_nmv
FROM spells LEFT JOIN stocked USING (sku)
