-- uses: ranked_rows, standard_scores
WITH scores AS (
    SELECT
        row_no,
        round(sum(weight * overall), 6) AS score,
        round(sum(weight * in_category), 6) AS category_score
    FROM standard_scores
    WHERE side = 'new'
    GROUP BY row_no
)
SELECT
    cat1, cat4, sku, campaign_name, campaign_price, score, category_score,
    rank() OVER (PARTITION BY cat1 ORDER BY category_score DESC) AS category_rank
FROM ranked_rows JOIN scores USING (row_no)
