-- uses: target_sales
WITH tree AS (
    SELECT
        (3 - grouping(cat1) - grouping(cat2) - grouping(cat3))::INT AS cat_level,
        cat1, cat2, cat3,
        coalesce(sum(orders), 0) AS orders,
        coalesce(sum(net_items), 0) AS net_items,
        coalesce(sum(nmv), 0) AS nmv,
        coalesce(sum(gmv), 0) AS gmv
    FROM target_sales
    GROUP BY ROLLUP (cat1, cat2, cat3)
)
SELECT
    child.*,
    child.gmv::DOUBLE / nullif(parent.gmv, 0) AS gmv_parent_share,
    child.gmv::DOUBLE / (SELECT nullif(gmv, 0) FROM tree WHERE cat_level = 0) AS gmv_total_share
FROM tree AS child
LEFT JOIN tree AS parent
    ON parent.cat_level = child.cat_level - 1
    AND coalesce(parent.cat1 = child.cat1, true)
    AND coalesce(parent.cat2 = child.cat2, true)
