-- The rows of the 120-day window, with 'None' for missing names and 0 for missing amounts.
-- uses: category_sales
SELECT * REPLACE (
    coalesce(business_type, 'None') AS business_type,
    coalesce(cat2, 'None') AS cat2,
    coalesce(cat3, 'None') AS cat3,
    coalesce(orders, 0) AS orders,
    coalesce(net_items, 0) AS net_items,
    coalesce(nmv, 0) AS nmv,
    coalesce(gmv, 0) AS gmv
)
FROM category_sales
WHERE ds = '20240314' AND sales_day BETWEEN DATE '2023-11-16' AND DATE '2024-03-14'
