-- uses: snapshot_lines
WITH hourly AS (
    SELECT *
    FROM trade_hourly
    WHERE loaded_at <= TIMESTAMP '2024-03-15 06:00:00'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
),
matched AS (
    SELECT
        coalesce(daily.order_create_date, hourly.order_create_date)::DATE AS order_day,
        CASE
            WHEN hourly.line_id IS NULL THEN 'daily_only'
            WHEN daily.line_id IS NULL THEN 'hourly_only'
            WHEN daily.paid_price IS DISTINCT FROM hourly.paid_price
                OR daily.nmv IS DISTINCT FROM hourly.nmv
                OR daily.exchange_rate IS DISTINCT FROM hourly.exchange_rate
                OR daily.is_fulfilled IS DISTINCT FROM hourly.is_fulfilled THEN 'differing'
            ELSE 'agreeing'
        END AS outcome,
        coalesce(daily.nmv * daily.exchange_rate, 0)
            - coalesce(hourly.nmv * hourly.exchange_rate, 0) AS gap
    FROM snapshot_lines AS daily FULL JOIN hourly ON daily.line_id = hourly.line_id
)
SELECT
    order_day,
    count(*) FILTER (outcome = 'agreeing') AS agreeing,
    count(*) FILTER (outcome = 'differing') AS differing,
    count(*) FILTER (outcome = 'daily_only') AS daily_only,
    count(*) FILTER (outcome = 'hourly_only') AS hourly_only,
    sum(gap) AS nmv_gap
FROM matched
WHERE order_day BETWEEN DATE '2024-02-15' AND DATE '2024-03-14'
GROUP BY order_day
