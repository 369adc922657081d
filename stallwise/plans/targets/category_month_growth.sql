-- uses: target_sales, target_months
WITH monthly AS (
    SELECT cat1, cat2, month_start, day_count, coalesce(sum(gmv), 0) AS gmv
    FROM (
        SELECT *, unnest((SELECT list(month_start) FROM target_months)) AS month_start
        FROM (SELECT DISTINCT cat1, cat2 FROM target_sales)
    )
    JOIN target_months USING (month_start)
    LEFT JOIN target_sales USING (cat1, cat2, month_start)
    GROUP BY ALL
)
SELECT *,
    gmv::DOUBLE / day_count AS gmv_per_day,
    gmv_per_day / nullif(lag(gmv::DOUBLE / day_count) OVER by_month, 0) AS growth_factor,
    rank() OVER (PARTITION BY cat1, month_start ORDER BY gmv DESC) AS gmv_rank
FROM monthly
WINDOW by_month AS (PARTITION BY cat1, cat2 ORDER BY month_start)
