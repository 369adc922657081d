-- uses: category_sales
SELECT
    regexp_replace(raw.cat1, '^[[:space:]()'',]+|[()'',]', '', 'g') AS cat1,
    coalesce(regexp_replace(raw.cat2, '^[[:space:]()'',]+|[()'',]', '', 'g'), 'None') AS cat2,
    coalesce(regexp_replace(raw.cat3, '^[[:space:]()'',]+|[()'',]', '', 'g'), 'None') AS cat3,
    month(month_start)::INT AS month_no,
    strftime(month_start, '%b') AS month_name,
    sum(orders) AS orders,
    sum(net_items) AS net_items,
    sum(nmv) AS nmv,
    sum(gmv) AS gmv
FROM category_sales AS raw
WHERE ds = '20240314' AND sales_day BETWEEN DATE '2023-11-16' AND DATE '2024-03-14'
GROUP BY raw.cat1, raw.cat2, raw.cat3, month_start
