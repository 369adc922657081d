-- uses: recent_sales, sellable_rows, campaign_offers
SELECT
    sku,
    sum(page_views)::BIGINT AS page_views,
    count(DISTINCT ds) FILTER (page_views > 0) AS view_days,
    (
        SELECT max(fulfillment_create_date)
        FROM trade_daily AS sold
        WHERE sold.sku = viewed.sku AND sold.ds = '20240314' AND is_fulfilled = 1 AND b2b = 0
    ) AS last_fulfilled,
    sku IN (SELECT sku FROM campaign_offers) AS in_campaign
FROM sku_traffic_daily AS viewed
WHERE ds >= '20240308'
    AND sku IN (SELECT sku FROM sellable_rows)
    AND sku NOT IN (SELECT sku FROM recent_sales)
GROUP BY sku
HAVING sum(viewed.page_views) > 0
