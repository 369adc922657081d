-- uses: deal_ranking
WITH outsiders AS (
    SELECT cat1, sku, round(max(score), 6) AS score, sum(orders)::BIGINT AS orders, sum(nmv) AS nmv
    FROM deal_ranking
    WHERE sku NOT IN (
        SELECT sku FROM deal_ranking
        WHERE campaign_name <> 'NOT IN BOWL' OR campaign_price <> 'NOT IN BOWL'
    )
    GROUP BY cat1, sku
)
SELECT
    cat1, sku,
    (row_number() OVER (PARTITION BY cat1 ORDER BY score DESC, sku))::INT AS deal_rank,
    score, orders, nmv
FROM outsiders
QUALIFY deal_rank <= 10
