-- uses: category_sales
WITH signed AS (
    SELECT *, CASE ds WHEN '20240314' THEN 1 WHEN '20240312' THEN -1 END AS sign
    FROM category_sales
    WHERE sign IS NOT NULL AND sales_day BETWEEN DATE '2023-11-16' AND DATE '2024-03-12'
)
SELECT
    cat1,
    coalesce(cat2, 'None') AS cat2,
    month_start,
    coalesce(sum(gmv) FILTER (sign = -1), 0) AS gmv_old,
    coalesce(sum(sign * gmv), 0) AS gmv_delta,
    coalesce(sum(nmv) FILTER (sign = -1), 0) AS nmv_old,
    coalesce(sum(sign * nmv), 0) AS nmv_delta,
    coalesce(sum(sign * orders), 0) AS orders_delta,
    coalesce(sum(sign * net_items), 0) AS net_items_delta
FROM signed
GROUP BY 1, 2, 3
HAVING gmv_delta <> 0 OR nmv_delta <> 0 OR orders_delta <> 0 OR net_items_delta <> 0
