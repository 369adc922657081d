WITH offers AS (
    SELECT DISTINCT
        sku, campaign_id, promo_price_minor::DECIMAL(35, 0) * 0.01 AS price, starts_at, ends_at
    FROM campaign_sku_dim
    WHERE sku_status = 2 AND starts_at < ends_at
)
SELECT
    sku,
    low.campaign_id AS low_campaign_id,
    low.price AS low_price,
    high.campaign_id AS high_campaign_id,
    high.price AS high_price,
    greatest(low.starts_at, high.starts_at) AS overlap_from,
    least(low.ends_at, high.ends_at) AS overlap_to
FROM offers AS low
JOIN offers AS high USING (sku)
WHERE low.price < high.price AND overlap_from < overlap_to
