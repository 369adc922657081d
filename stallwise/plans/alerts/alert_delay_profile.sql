-- uses: hourly_rows
WITH first_alerts AS (
    SELECT
        coalesce(business_type, 'None') AS business_type,
        greatest(date_sub('hour', order_create_date, loaded_at), 0) AS delay_hours,
        loaded_at::DATE > order_create_date::DATE AS is_missed,
        (unit_price - paid_price) * exchange_rate AS gap
    FROM hourly_rows
    WHERE alerts AND order_create_date::DATE BETWEEN DATE '2024-02-15' AND DATE '2024-03-14'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) = 1
)
SELECT
    business_type,
    delay_hours,
    count(*) AS alert_lines,
    count(*) FILTER (is_missed) AS missed_lines,
    coalesce(sum(gap) FILTER (is_missed), 0) AS missed_gap,
    sum(count(*)) OVER (PARTITION BY business_type ORDER BY delay_hours)
        / sum(count(*)) OVER (PARTITION BY business_type) AS arrived_share
FROM first_alerts
GROUP BY business_type, delay_hours
