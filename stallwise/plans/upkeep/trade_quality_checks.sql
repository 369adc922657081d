WITH checked AS (
    SELECT
        ds,
        row_number() OVER (PARTITION BY ds, line_id) > 1 AS repeated_line,
        cat1 IS NULL OR cat2 IS NULL OR cat3 IS NULL AS missing_category,
        exchange_rate IS NULL OR exchange_rate <= 0 AS bad_rate,
        unit_price IS NULL OR unit_price <= 0 AS bad_unit_price,
        (is_fulfilled IN (0, 1) AND b2b IN (0, 1)) IS NOT TRUE AS bad_flag,
        is_fulfilled = 1 AND fulfillment_create_date IS NULL AS fulfilled_without_date,
        fulfillment_create_date < order_create_date AS fulfilled_before_order,
        unit_price - coalesce(list_sum([*COLUMNS('_discount$')]), 0) <> paid_price
            AS unexplained_price
    FROM trade_daily
)
SELECT
    ds,
    rule_name,
    count(*) AS checked_rows,
    count(*) FILTER (is_broken) AS failed_rows,
    failed_rows / checked_rows AS failed_share
FROM checked UNPIVOT INCLUDE NULLS (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (ds))))
GROUP BY ds, rule_name
