-- uses: target_sales
WITH paths AS (
    SELECT
        cat1, cat2, cat3,
        coalesce(sum(net_items) FILTER (month(month_start) = 1), 0) AS items_old,
        coalesce(sum(net_items) FILTER (month(month_start) = 2), 0) AS items_new,
        coalesce(sum(nmv) FILTER (month(month_start) = 1), 0) AS nmv_old,
        coalesce(sum(nmv) FILTER (month(month_start) = 2), 0) AS nmv_new
    FROM target_sales
    WHERE month(month_start) IN (1, 2)
    GROUP BY ALL
)
SELECT *,
    -- Cutting the quotient to thousandths, in whole numbers, doesn't change how it rounds to cents.
    round(
        CASE WHEN items_old > 0 THEN
            (
                (nmv_old * 1000000)::HUGEINT * ((items_new - items_old) * 100)::HUGEINT
                // (items_old * 100000)::HUGEINT
            )::DECIMAL(30, 0) * 0.001
        ELSE nmv_new - nmv_old END,
        2
    ) AS volume_effect,
    nmv_new - nmv_old - volume_effect::DECIMAL(38, 6) AS value_effect
FROM paths
