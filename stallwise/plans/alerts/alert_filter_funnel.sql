WITH outcomes AS (
    SELECT [
        order_create_date::DATE = DATE '2024-03-15',
        sign(nullif(unit_price, 0)) * paid_price < 0.4 * abs(unit_price),
        cat3 <> 'Packaging Material',
        voucher_code NOT LIKE 'REF%',
        b2b = 0
    ] AS passes
    FROM trade_hourly
),
steps(step_no, step_name) AS (
    VALUES (1, 'same_day'), (2, 'deep_discount'), (3, 'not_packaging'), (4, 'not_referral'),
        (5, 'retail')
)
SELECT
    step_no,
    step_name,
    count(passes) AS rows_in,
    count(passes) FILTER (passes[step_no] IS NULL) AS rows_unknown,
    count(passes) FILTER (NOT passes[step_no]) AS rows_failed,
    count(passes) FILTER (passes[step_no]) AS rows_out
FROM steps
LEFT JOIN outcomes ON len(list_filter(passes[:step_no - 1], lambda passed: passed)) = step_no - 1
GROUP BY step_no, step_name
