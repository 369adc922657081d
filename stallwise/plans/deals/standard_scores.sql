-- Each metric of each ranked row, standardized over its day's ranking and over its category.
-- uses: ranked_rows, deal_weights
SELECT
    side, row_no, sku, metric_name, weight, value,
    CASE WHEN min(value) OVER ranking = max(value) OVER ranking THEN 0
        ELSE (value - avg(value) OVER ranking) / stddev_samp(value) OVER ranking
    END AS overall,
    CASE WHEN min(value) OVER category = max(value) OVER category THEN 0
        ELSE (value - avg(value) OVER category) / stddev_samp(value) OVER category
    END AS in_category
FROM ranked_rows
UNPIVOT (
    value FOR metric_name IN (
        orders, items_sold, nmv, gmv, cart, coupon, page_views, cr, aiv, aov, g2n
    )
)
JOIN deal_weights USING (metric_name)
WINDOW ranking AS (PARTITION BY side, metric_name),
    category AS (PARTITION BY side, metric_name, cat1)
