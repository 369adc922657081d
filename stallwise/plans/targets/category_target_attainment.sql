-- uses: category_sales
WITH sales AS (
    SELECT cat1, month_start, sum(gmv) AS gmv
    FROM category_sales
    WHERE ds = '20240314' AND sales_day BETWEEN DATE '2023-11-01' AND DATE '2024-03-14'
    GROUP BY ALL
),
targets AS (
    SELECT target_name AS cat1, target_month AS month_start, sum(gmv_target) AS gmv_target
    FROM gmv_targets
    WHERE target_kind = 'cat1' AND target_name IS NOT NULL AND day(target_month) = 1
        AND target_month BETWEEN DATE '2023-11-01' AND DATE '2024-03-01'
    GROUP BY ALL
),
matched AS (
    SELECT cat1, month_start, coalesce(gmv, 0) AS gmv, gmv_target
    FROM sales FULL JOIN targets USING (cat1, month_start)
)
SELECT *,
    gmv::DOUBLE * CASE WHEN month(month_start) = 3 THEN 31 / 14 ELSE 1 END AS projected_gmv,
    gmv::DOUBLE / nullif(gmv_target, 0) AS attainment,
    projected_gmv / nullif(gmv_target, 0) AS projected_attainment
FROM matched
