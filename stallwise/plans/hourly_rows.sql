-- Every row of the hourly feed, and whether it alerts.
SELECT *,
    coalesce(
        b2b = 0
        AND sign(unit_price) * paid_price < 0.4 * abs(unit_price)
        AND cat3 <> 'Packaging Material'
        AND voucher_code NOT LIKE 'REF%',
        false
    ) AS alerts
FROM trade_hourly
