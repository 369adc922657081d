SELECT DISTINCT sku, campaign_name, promo_price_minor::DECIMAL(35, 0) * 0.01 AS campaign_price
FROM campaign_sku_dim
WHERE master_campaign_id = 10215 AND sku_status = 2
