-- uses: latest_lines
WITH verdicts AS (
    SELECT
        line_id,
        arg_max(is_abuse, reviewed_at) = 1 AS is_abuse,
        arg_max(discount_reviews.is_abuse, reviewed_at) FILTER (reviewed_at < '2024-03-15') AS label
    FROM discount_reviews
    WHERE discount_reviews.is_abuse IN (0, 1)
    GROUP BY line_id
),
lines AS (
    SELECT * REPLACE (if(order_create_date < '2024-03-15', label, NULL) AS label),
        least(greatest((paid_price * 1000)::HUGEINT // (unit_price * 100)::HUGEINT, 0), 10)
            AS tenths,
        regexp_replace(voucher_code, '[0-9]', '', 'g') AS family
    FROM latest_lines LEFT JOIN verdicts USING (line_id)
    WHERE b2b = 0 AND unit_price > 0 AND paid_price IS NOT NULL
        AND order_create_date::DATE BETWEEN DATE '2024-01-15' AND DATE '2024-03-15'
),
rates AS (
    SELECT *,
        (coalesce(sum(label) OVER (), 0) + 1) / (count(label) OVER () + 2) AS overall,
        (coalesce(sum(label) OVER depth, 0) + 5 * overall) / (count(label) OVER depth + 5)
            AS by_depth,
        (coalesce(sum(label) OVER kin, 0) + 5 * by_depth) / (count(label) OVER kin + 5) AS risk
    FROM lines
    WINDOW depth AS (PARTITION BY tenths), kin AS (PARTITION BY tenths, family)
)
SELECT
    line_id, order_id, sku, voucher_code, alerts AS is_alerting, risk AS abuse_risk,
    risk * ((unit_price - paid_price) * exchange_rate)::DOUBLE AS expected_loss, is_abuse
FROM rates
WHERE order_create_date::DATE = DATE '2024-03-15' AND paid_price < unit_price
