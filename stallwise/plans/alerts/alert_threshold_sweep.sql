-- uses: snapshot_lines
WITH tried AS (
    SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct
    FROM snapshot_lines
    WHERE b2b = 0 AND cat3 <> 'Packaging Material' AND voucher_code NOT LIKE 'REF%'
        AND paid_price IS NOT NULL AND unit_price <> 0
),
judged AS (
    SELECT *, sign(unit_price) * paid_price * 100 < threshold_pct * abs(unit_price) AS flagged
    FROM tried
)
SELECT
    coalesce(cat1, 'None') AS cat1,
    threshold_pct,
    count(*) AS eligible_lines,
    count(*) FILTER (flagged) AS alert_lines,
    count(DISTINCT order_id) FILTER (flagged) AS alert_orders,
    coalesce(sum((unit_price - paid_price) * exchange_rate) FILTER (flagged), 0) AS price_gap
FROM judged
GROUP BY 1, 2
