SELECT
    ds,
    count(*) AS row_count,
    count(DISTINCT line_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(*) - count(voucher_code) AS null_voucher_rows,
    coalesce(sum(gmv * exchange_rate), 0) AS gmv,
    coalesce(sum(nmv * exchange_rate), 0) AS nmv
FROM trade_daily
GROUP BY ds
