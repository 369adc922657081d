-- uses: hourly_rows
WITH voucher_uses AS (
    SELECT *,
        coalesce(used_at > lag(used_at) OVER in_order + INTERVAL 30 MINUTE, true) AS starts_burst
    FROM (
        SELECT DISTINCT voucher_code, order_id, order_create_date AS used_at
        FROM hourly_rows
        WHERE alerts
    )
    WINDOW in_order AS (PARTITION BY voucher_code ORDER BY used_at)
)
SELECT voucher_code, min(used_at) AS first_used, max(used_at) AS last_used, count(*) AS use_count
FROM (
    SELECT *, sum(starts_burst::INT) OVER (PARTITION BY voucher_code ORDER BY used_at) AS burst_no
    FROM voucher_uses
)
GROUP BY voucher_code, burst_no
