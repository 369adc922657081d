-- uses: snapshot_lines
WITH in_force AS (
    SELECT
        line_id, order_id, sku, campaign_id, unit_price,
        promo_price_minor::DECIMAL(35, 0) * 0.01 AS campaign_price
    FROM snapshot_lines
    JOIN campaign_sku_dim USING (sku)
    WHERE b2b = 0 AND sku_status = 2 AND promo_price_minor IS NOT NULL
        AND order_create_date >= starts_at AND order_create_date < ends_at
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY promo_price_minor, campaign_id) = 1
)
SELECT *, unit_price - campaign_price AS price_diff FROM in_force WHERE price_diff <> 0
