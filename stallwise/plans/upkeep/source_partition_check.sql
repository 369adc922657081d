WITH expected AS (
    SELECT source_name, first_day + unnest(range(day_count))::INT AS load_day
    FROM (
        VALUES
            ('sku_traffic_daily', DATE '2024-02-15', 30),
            ('trade_hourly', DATE '2024-02-15', 30),
            ('trade_daily', DATE '2024-03-12', 3)
    ) AS sources(source_name, first_day, day_count)
),
delivered AS (
    SELECT 'sku_traffic_daily' AS source, ds FROM sku_traffic_daily
    UNION ALL SELECT 'trade_hourly', strftime(loaded_at, '%Y%m%d') FROM trade_hourly
    UNION ALL SELECT 'trade_daily', ds FROM trade_daily
),
counts AS (
    SELECT source_name, load_day, count(ds) AS row_count
    FROM expected LEFT JOIN delivered ON source = source_name AND ds = strftime(load_day, '%Y%m%d')
    GROUP BY source_name, load_day
)
SELECT *,
    lag(nullif(row_count, 0) IGNORE NULLS) OVER (PARTITION BY source_name ORDER BY load_day)
        AS previous_count,
    CASE
        WHEN row_count = 0 THEN 'missing' WHEN row_count < previous_count / 2 THEN 'thin' ELSE 'ok'
    END AS load_status
FROM counts
