-- uses: target_sales
WITH skus AS (
    SELECT cat1, sku, sum(gmv) AS gmv FROM target_sales GROUP BY ALL HAVING sum(gmv) > 0
)
SELECT *,
    row_number() OVER by_size AS sku_rank,
    gmv::DOUBLE / sum(gmv) OVER category AS gmv_share,
    (sum(gmv) OVER by_size)::DOUBLE / sum(gmv) OVER category AS cumulative_share,
    CASE
        WHEN sum(gmv) OVER by_size - gmv < 0.8 * sum(gmv) OVER category THEN 'A'
        WHEN sum(gmv) OVER by_size - gmv < 0.95 * sum(gmv) OVER category THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM skus
WINDOW category AS (PARTITION BY cat1), by_size AS (PARTITION BY cat1 ORDER BY gmv DESC, sku)
