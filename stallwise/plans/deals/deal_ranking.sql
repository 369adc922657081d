-- uses: ranked_rows, standard_scores
WITH scores AS (
    SELECT
        row_no,
        sum(weight * overall) FILTER (metric_name = 'orders') AS orders_score,
        sum(weight * overall) FILTER (metric_name = 'items_sold') AS items_sold_score,
        sum(weight * overall) FILTER (metric_name = 'nmv') AS nmv_score,
        sum(weight * overall) FILTER (metric_name = 'gmv') AS gmv_score,
        sum(weight * overall) FILTER (metric_name = 'cart') AS cart_score,
        sum(weight * overall) FILTER (metric_name = 'coupon') AS coupon_score,
        sum(weight * overall) FILTER (metric_name = 'page_views') AS page_views_score,
        sum(weight * overall) FILTER (metric_name = 'cr') AS cr_score,
        sum(weight * overall) FILTER (metric_name = 'aiv') AS aiv_score,
        sum(weight * overall) FILTER (metric_name = 'aov') AS aov_score,
        sum(weight * overall) FILTER (metric_name = 'g2n') AS g2n_score,
        sum(weight * overall) AS score
    FROM standard_scores
    WHERE side = 'new'
    GROUP BY row_no
)
SELECT * EXCLUDE (row_no, side) FROM ranked_rows JOIN scores USING (row_no)
