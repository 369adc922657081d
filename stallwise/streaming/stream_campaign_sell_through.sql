-- uses: latest_lines
SELECT
    campaign_id,
    sku,
    count(*) AS line_count,
    coalesce(sum(net_item), 0) AS net_items,
    coalesce(sum(nmv * exchange_rate), 0) AS nmv
FROM (
    SELECT DISTINCT campaign_id, sku, line_id, net_item, nmv, exchange_rate
    FROM latest_lines JOIN campaign_sku_dim USING (sku)
    WHERE b2b = 0 AND master_campaign_id = 10215 AND sku_status = 2
        AND order_create_date >= starts_at AND order_create_date < ends_at
)
GROUP BY campaign_id, sku
