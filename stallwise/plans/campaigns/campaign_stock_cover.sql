-- uses: snapshot_lines
WITH skus AS (
    SELECT
        sku,
        ceil(date_diff('microsecond', TIMESTAMP '2024-03-15', max(ends_at)) / 86400e6)::INT
            AS days_left,
        (SELECT min(stock_available) FROM sku_dim WHERE sku = entries.sku) AS stock_available,
        (
            SELECT coalesce(sum(net_item), 0)
            FROM snapshot_lines
            WHERE sku = entries.sku AND is_fulfilled = 1 AND b2b = 0
                AND fulfillment_create_date::DATE BETWEEN DATE '2024-01-15' AND DATE '2024-03-14'
        ) AS items_sold
    FROM campaign_sku_dim AS entries
    WHERE master_campaign_id = 10215 AND sku_status = 2 AND ends_at > TIMESTAMP '2024-03-15'
    GROUP BY sku
)
SELECT *,
    CASE WHEN items_sold > 0 THEN stock_available * 60 / items_sold::DOUBLE END AS cover_days,
    CASE
        WHEN stock_available IS NULL THEN 'unknown'
        WHEN stock_available <= 0 THEN 'out'
        WHEN items_sold > 0 AND stock_available * 60 < days_left * items_sold THEN 'short'
        ELSE 'ok'
    END AS stock_status
FROM skus
