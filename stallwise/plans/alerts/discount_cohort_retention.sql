-- uses: snapshot_lines
WITH aged AS (
    SELECT
        *,
        min(order_create_date::DATE) OVER (PARTITION BY buyer_id) AS first_day,
        order_create_date::DATE - first_day AS days_since
    FROM snapshot_lines
    WHERE is_fulfilled = 1 AND b2b = 0 AND buyer_id IS NOT NULL
),
per_buyer AS (
    SELECT
        date_trunc('month', first_day)::DATE AS cohort_month,
        CASE
            WHEN bool_or(days_since = 0 AND alerts) THEN 'deep_discount'
            WHEN bool_or(days_since = 0 AND voucher_code LIKE 'REF%') THEN 'referral'
            WHEN bool_or(days_since = 0 AND voucher_code <> '') THEN 'voucher'
            ELSE 'none'
        END AS incentive,
        max(days_since) > 0 AS returned,
        sum((unit_price - paid_price) * exchange_rate) FILTER (days_since = 0) AS given,
        sum(nmv * exchange_rate) FILTER (days_since > 0) AS spent
    FROM aged
    WHERE days_since <= 30 AND first_day + 30 <= DATE '2024-03-14'
    GROUP BY buyer_id, first_day
)
SELECT
    cohort_month, incentive,
    count(*) AS buyers,
    count(*) FILTER (returned) AS returning_buyers,
    coalesce(sum(given), 0) AS first_discount,
    coalesce(sum(spent), 0) AS later_nmv,
    returning_buyers / buyers AS return_rate,
    later_nmv::DOUBLE / nullif(first_discount, 0) AS payback
FROM per_buyer
GROUP BY cohort_month, incentive
