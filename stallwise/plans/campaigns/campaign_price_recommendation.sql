-- uses: snapshot_lines, sku_scores
WITH activity AS (
    SELECT order_create_date::DATE AS day, median(count(*)) OVER () / count(*) AS scale
    FROM trade_daily
    WHERE ds = '20240314' AND is_fulfilled = 1 AND b2b = 0
        AND day BETWEEN DATE '2023-11-16' AND DATE '2024-03-14'
    GROUP BY day
),
offers AS (
    SELECT
        sku, day,
        min(promo_price_minor / 100) AS offer_price,
        max(date_sub('second', greatest(starts_at, day), least(ends_at, day + 1)) / 86400) AS covers
    FROM (SELECT *, DATE '2023-11-16' + unnest(range(120))::INT AS day FROM campaign_sku_dim)
    WHERE sku_status = 2 AND promo_price_minor IS NOT NULL
        AND starts_at < ends_at AND starts_at < day + 1 AND ends_at > day
    GROUP BY sku, day
),
sales AS (
    SELECT
        sku, net_item, net_item * scale AS items, nmv * exchange_rate AS nmv,
        covers IS NULL AS is_plain,
        CASE WHEN unit_price > 0 AND unit_price BETWEEN 0.4 * list_price AND list_price
            THEN (unit_price * 100)::HUGEINT
        END AS cents
    FROM (SELECT *, order_create_date::DATE AS day FROM snapshot_lines)
    JOIN activity USING (day)
    LEFT JOIN offers USING (sku, day)
    WHERE is_fulfilled = 1 AND b2b = 0
),
usual AS (
    SELECT
        sku,
        coalesce(
            (sum(2 * cents + 1) FILTER (is_plain)) // (2 * count(cents) FILTER (is_plain)),
            sum(2 * cents + 1) // (2 * count(cents))
        )::DECIMAL(35, 0) * 0.01 AS regular_price,
        coalesce(
            sum(nmv) FILTER (is_plain) / nullif(sum(net_item) FILTER (is_plain), 0),
            sum(nmv) / nullif(sum(net_item), 0),
            0
        ) AS item_value,
        sum(items) FILTER (is_plain) AS plain_items,
        coalesce(sum(items) FILTER (NOT is_plain), 0) AS campaign_items
    FROM sales
    GROUP BY sku
),
days_left AS (
    SELECT coalesce(first(days ORDER BY entries DESC, days), 7)
    FROM (
        SELECT
            ceil(date_sub('second', TIMESTAMP '2024-03-15', ends_at) / 86400) AS days,
            count(*) AS entries
        FROM campaign_sku_dim
        WHERE sku_status = 2 AND master_campaign_id = 10215 AND days > 0
        GROUP BY days
    )
),
histories AS (
    SELECT
        sku, regular_price, item_value,
        plain_items / (120 - count(covers)) AS plain_rate,
        greatest(coalesce(plain_rate, campaign_items / 120) * (FROM days_left), 0) AS demand,
        campaign_items - plain_rate * count(covers) AS extra,
        plain_rate * sum(covers * (1 - offer_price / regular_price)) AS exposure
    FROM usual LEFT JOIN offers USING (sku)
    GROUP BY sku, regular_price, item_value, plain_items, campaign_items
),
products AS (
    SELECT
        sku,
        coalesce(regexp_replace(min(cat1), '^[[:space:]()'',]+|[()'',]', '', 'g'), 'None') AS cat1,
        min(stock_available) FILTER (is_visible = 1 AND is_purchasable = 1 AND stock_available > 0)
            AS stock_available
    FROM sku_dim
    GROUP BY sku
),
responses AS (
    SELECT *,
        coalesce(
            sum(extra) FILTER (exposure > 1e-9) OVER ()
            / sum(exposure) FILTER (exposure > 1e-9) OVER (),
            0
        ) AS overall,
        (coalesce(sum(extra) FILTER (exposure > 1e-9) OVER category, 0) + 100 * overall)
            / (coalesce(sum(exposure) FILTER (exposure > 1e-9) OVER category, 0) + 100) AS response
    FROM products LEFT JOIN histories USING (sku)
    WINDOW category AS (PARTITION BY cat1)
),
top_skus AS (
    SELECT sku AS ranked_as, place AS deal_rank
    FROM sku_scores
    WHERE side = 'new'
    QUALIFY place <= ceil(count(*) OVER () / 10)
)
SELECT
    sku, cat1, deal_rank, stock_available, regular_price, response,
    CASE WHEN response > 1 AND demand > 0 AND stock_available > demand
        THEN least(0.6, (response - 1) / response / 2, (stock_available / demand - 1) / response)
        ELSE 0
    END AS discount,
    (regular_price * (1 - discount))::DECIMAL(38, 2) AS recommended_price,
    least(stock_available, coalesce(demand, 0) * (1 + response * discount)) AS expected_items,
    expected_items * coalesce(item_value, 0) * (1 - discount) AS expected_nmv,
    least(stock_available, coalesce(demand, 0)) * coalesce(item_value, 0) AS regular_nmv
FROM responses
JOIN top_skus ON ranked_as = regexp_replace(sku, '^[[:space:]()'',]+|[()'',]', '', 'g')
WHERE stock_available IS NOT NULL
