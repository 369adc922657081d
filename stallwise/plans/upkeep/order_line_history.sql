WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT line_id, loaded_at, is_fulfilled, paid_price, net_item FROM trade_hourly)
    WINDOW loads AS (PARTITION BY line_id ORDER BY loaded_at)
    QUALIFY row_number() OVER loads = 1
        OR is_fulfilled IS DISTINCT FROM lag(is_fulfilled) OVER loads
        OR paid_price IS DISTINCT FROM lag(paid_price) OVER loads
        OR net_item IS DISTINCT FROM lag(net_item) OVER loads
)
SELECT
    line_id,
    (row_number() OVER versions)::INT AS version_no,
    is_fulfilled, paid_price, net_item,
    loaded_at AS valid_from,
    lead(loaded_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY line_id ORDER BY loaded_at)
