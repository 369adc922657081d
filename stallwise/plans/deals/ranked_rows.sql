-- The unscored rows of each day's ranking, numbered so that equal rows can be told apart.
-- uses: candidates_by_day
SELECT
    row_number() OVER (ORDER BY candidates_by_day) AS row_no,
    * REPLACE (
        coalesce(nmv, 0) AS nmv,
        coalesce(gmv, 0) AS gmv,
        coalesce(cart, 0) AS cart,
        coalesce(coupon, 0) AS coupon,
        coalesce(page_views, 0) AS page_views,
        coalesce(cr, 0) AS cr
    ),
    coalesce(nmv::DOUBLE / items_sold, 0) AS aiv,
    coalesce(nmv::DOUBLE / orders, 0) AS aov,
    coalesce(nmv::DOUBLE / nullif(gmv, 0), 0) AS g2n
FROM candidates_by_day
WHERE cat1 NOT IN ('Groceries', 'Digital Goods', 'Stationery & Craft', 'Motors')
