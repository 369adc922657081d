-- The weight of each metric in the deal score.
SELECT metric_name, weight::DOUBLE AS weight
FROM (
    VALUES ('orders', 0.25), ('items_sold', 0.15), ('nmv', 0.25), ('gmv', 0.05), ('cart', 0.05),
        ('coupon', 0.05), ('page_views', 0.05), ('cr', 0.05), ('aiv', 0.02), ('aov', 0.03),
        ('g2n', 0.05)
) AS weights(metric_name, weight)
