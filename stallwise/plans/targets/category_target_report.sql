-- uses: target_base
WITH own AS (
    SELECT
        ['cat3', 'cat2', 'cat1'][1 + grouping(cat2) + grouping(cat3)] AS sheet,
        cat1, cat2, cat3,
        sum(gmv) FILTER (month_no = 12) AS gmv_dec,
        sum(gmv) FILTER (month_no = 2) AS gmv_feb,
        sum(gmv) FILTER (month_no = 1) AS gmv_jan,
        sum(gmv) FILTER (month_no = 3) AS gmv_mar,
        sum(gmv) FILTER (month_no = 11) AS gmv_nov,
        sum(net_items) FILTER (month_no = 12) AS net_items_dec,
        sum(net_items) FILTER (month_no = 2) AS net_items_feb,
        sum(net_items) FILTER (month_no = 1) AS net_items_jan,
        sum(net_items) FILTER (month_no = 3) AS net_items_mar,
        sum(net_items) FILTER (month_no = 11) AS net_items_nov,
        sum(nmv) FILTER (month_no = 12) AS nmv_dec,
        sum(nmv) FILTER (month_no = 2) AS nmv_feb,
        sum(nmv) FILTER (month_no = 1) AS nmv_jan,
        sum(nmv) FILTER (month_no = 3) AS nmv_mar,
        sum(nmv) FILTER (month_no = 11) AS nmv_nov,
        sum(orders) FILTER (month_no = 12) AS orders_dec,
        sum(orders) FILTER (month_no = 2) AS orders_feb,
        sum(orders) FILTER (month_no = 1) AS orders_jan,
        sum(orders) FILTER (month_no = 3) AS orders_mar,
        sum(orders) FILTER (month_no = 11) AS orders_nov,
        sum(gmv) AS gmv,
        sum(net_items) AS net_items,
        sum(nmv) AS nmv,
        sum(orders) AS orders
    FROM target_base
    GROUP BY cat1, ROLLUP (cat2, cat3)
),
totals AS (
    SELECT
        sheet, cat1, cat2, cat3,
        coalesce(COLUMNS('.*_(dec|feb|jan|mar|nov)$'), 0) AS '\0',
        coalesce(sum(COLUMNS('^(gmv|net_items|nmv|orders)$')) OVER namesakes, 0) AS '\0'
    FROM own
    WINDOW namesakes AS (PARTITION BY sheet, coalesce(cat3, cat2, cat1))
)
SELECT *,
    gmv::DOUBLE / nullif(sum(gmv) OVER (PARTITION BY sheet), 0) AS gmv_catmix,
    nmv::DOUBLE / nullif(sum(nmv) OVER (PARTITION BY sheet), 0) AS nmv_catmix,
    nmv::DOUBLE / nullif(gmv, 0) AS g2n,
    net_items::DOUBLE / nullif(sum(net_items) OVER (PARTITION BY sheet), 0) AS nis_catmix,
    nmv::DOUBLE / nullif(net_items, 0) AS aiv,
    nmv::DOUBLE / nullif(orders, 0) AS aov
FROM totals
