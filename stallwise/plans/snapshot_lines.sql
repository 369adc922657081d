-- Each line of the latest snapshot once, and whether it alerts.
SELECT DISTINCT *,
    coalesce(
        b2b = 0
        AND sign(unit_price) * paid_price < 0.4 * abs(unit_price)
        AND cat3 <> 'Packaging Material'
        AND voucher_code NOT LIKE 'REF%',
        false
    ) AS alerts
FROM trade_daily
WHERE ds = '20240314'
