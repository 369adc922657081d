-- uses: target_sales, target_months
WITH cells AS (
    SELECT *, unnest((SELECT list(month_start) FROM target_months)) AS month_start
    FROM (SELECT DISTINCT cat1, cat2, cat3 FROM target_sales)
)
SELECT
    cat1, cat2, cat3,
    strftime(month_start, '%b') AS month_name,
    month_start,
    measure_name,
    coalesce(sum(term), 0)::DECIMAL(38, 6) AS amount
FROM (SELECT * FROM cells LEFT JOIN target_sales USING (cat1, cat2, cat3, month_start))
UNPIVOT INCLUDE NULLS (term FOR measure_name IN (orders, net_items, nmv, gmv))
GROUP BY ALL
