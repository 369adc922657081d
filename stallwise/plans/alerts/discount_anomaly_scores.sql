-- uses: snapshot_lines, latest_lines
WITH lines AS (
    SELECT *, false AS is_today FROM snapshot_lines
    WHERE order_create_date::DATE BETWEEN DATE '2024-01-15' AND DATE '2024-03-14'
    UNION ALL BY NAME
    SELECT *, true AS is_today FROM latest_lines
    WHERE order_create_date::DATE = DATE '2024-03-15'
),
priced AS (
    SELECT *,
        unit_price - paid_price - coalesce(list_sum([*COLUMNS('_discount$')]), 0) AS unexplained
    FROM lines
    WHERE b2b = 0 AND unit_price > 0 AND paid_price IS NOT NULL
),
shares AS (
    SELECT *,
        coalesce(amount, 0)::DOUBLE / unit_price AS raw_value,
        if(is_today, raw_value, greatest(-1, least(1, raw_value))) AS value,
        unnest(['sku', 'seller', 'voucher']) AS profile,
        unnest([sku, seller_name, voucher_code]) AS owner
    FROM priced
    UNPIVOT INCLUDE NULLS (amount FOR share IN (COLUMNS('_discount$'), unexplained))
),
squared_scores AS (
    SELECT *,
        count(*) FILTER (NOT is_today) OVER own + 10 AS weight,
        (
            coalesce(sum(value) FILTER (NOT is_today) OVER own, 0)
            + 10 * coalesce(avg(value) FILTER (NOT is_today) OVER marketplace, 0)
        ) / weight AS mean,
        (
            coalesce(sum(value ** 2) FILTER (NOT is_today) OVER own, 0)
            + 10 * coalesce(avg(value ** 2) FILTER (NOT is_today) OVER marketplace, 0)
        ) / weight AS mean_square,
        (value - mean) ** 2 / (mean_square - mean ** 2 + 0.02 ** 2) AS squared
    FROM shares
    WINDOW own AS (PARTITION BY share, profile, owner), marketplace AS (PARTITION BY share, profile)
    QUALIFY is_today
)
SELECT
    line_id, order_id, sku, seller_name, voucher_code, unit_price, paid_price,
    alerts AS is_alerting,
    sqrt(avg(squared) FILTER (profile = 'sku')) AS sku_score,
    sqrt(avg(squared) FILTER (profile = 'seller')) AS seller_score,
    sqrt(avg(squared) FILTER (profile = 'voucher')) AS voucher_score,
    (sku_score + seller_score + voucher_score) / 3 AS anomaly_score,
    last(share ORDER BY round(share_total, 6), share) AS main_cause
FROM (SELECT *, sum(squared) OVER (PARTITION BY line_id, share) AS share_total FROM squared_scores)
GROUP BY line_id, order_id, sku, seller_name, voucher_code, unit_price, paid_price, alerts
