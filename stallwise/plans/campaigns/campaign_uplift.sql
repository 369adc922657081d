-- uses: snapshot_lines
WITH periods AS (
    SELECT campaign_id, sku, min(starts_at) AS first_start, max(ends_at) AS last_end
    FROM campaign_sku_dim
    WHERE sku_status = 2 AND starts_at < ends_at
    GROUP BY campaign_id, sku
    HAVING last_end <= TIMESTAMP '2024-03-15'
),
matched AS (
    SELECT
        campaign_id, sku, net_item, nmv * exchange_rate AS nmv,
        order_create_date >= first_start - (last_end - first_start)
            AND order_create_date < first_start AS is_before,
        order_create_date >= first_start AND order_create_date < last_end AS is_during
    FROM periods
    LEFT JOIN (SELECT * FROM snapshot_lines WHERE is_fulfilled = 1 AND b2b = 0) USING (sku)
)
SELECT
    campaign_id,
    count(DISTINCT sku) AS sku_count,
    coalesce(sum(net_item) FILTER (is_before), 0) AS items_before,
    coalesce(sum(net_item) FILTER (is_during), 0) AS items_during,
    coalesce(sum(nmv) FILTER (is_before), 0) AS nmv_before,
    coalesce(sum(nmv) FILTER (is_during), 0) AS nmv_during,
    items_during::DOUBLE / nullif(items_before, 0) AS item_lift,
    nmv_during::DOUBLE / nullif(nmv_before, 0) AS nmv_lift
FROM matched
GROUP BY campaign_id
