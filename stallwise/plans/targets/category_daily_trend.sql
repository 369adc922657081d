-- uses: target_sales
WITH daily AS (
    SELECT cat1, cat2, sales_day, coalesce(sum(gmv), 0) AS gmv
    FROM (
        SELECT *, DATE '2023-11-16' + unnest(range(120))::INT AS sales_day
        FROM (SELECT DISTINCT cat1, cat2 FROM target_sales)
    )
    LEFT JOIN target_sales USING (cat1, cat2, sales_day)
    GROUP BY ALL
)
SELECT *,
    sum(gmv) OVER (by_day ROWS 6 PRECEDING) AS gmv_7d,
    sum(gmv) OVER (PARTITION BY cat1, cat2, month(sales_day) ORDER BY sales_day) AS gmv_mtd,
    CASE WHEN sales_day >= DATE '2023-11-16' + 13 THEN
        gmv_7d::DOUBLE / nullif(sum(gmv) OVER (by_day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)
    END AS week_factor
FROM daily
WINDOW by_day AS (PARTITION BY cat1, cat2 ORDER BY sales_day)
