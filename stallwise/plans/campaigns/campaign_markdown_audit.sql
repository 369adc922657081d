-- uses: snapshot_lines
WITH offers AS (
    SELECT DISTINCT
        sku, campaign_id, starts_at::DATE AS start_day, promo_price_minor * 0.01 AS campaign_price
    FROM campaign_sku_dim
    WHERE sku_status = 2 AND starts_at < ends_at AND promo_price_minor IS NOT NULL
),
daily AS (
    SELECT sku AS sold_sku, order_create_date::DATE AS order_day, unit_price
    FROM snapshot_lines
    WHERE b2b = 0 AND unit_price > 0
    GROUP BY sold_sku, order_day, unit_price
    QUALIFY row_number() OVER (PARTITION BY sold_sku, order_day ORDER BY -count(*), unit_price) = 1
)
SELECT
    sku, campaign_id, start_day, campaign_price,
    count(unit_price)::INT AS priced_days,
    min(unit_price) AS lowest_price,
    quantile_disc(unit_price, 0.5) AS usual_price,
    1 - campaign_price::DOUBLE / usual_price::DOUBLE AS markdown,
    CASE
        WHEN priced_days = 0 THEN 'unknown'
        WHEN campaign_price >= usual_price THEN 'not_cheaper'
        WHEN campaign_price >= lowest_price THEN 'seen_before'
        ELSE 'new_low'
    END AS verdict
FROM offers
LEFT JOIN daily ON sku = sold_sku AND order_day >= start_day - 30 AND order_day < start_day
GROUP BY sku, campaign_id, start_day, campaign_price
