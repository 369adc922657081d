SELECT sku, sum(page_views)::BIGINT AS page_views
FROM sku_traffic_daily
WHERE sku IS NOT NULL AND ds >= '20240308'
GROUP BY sku
