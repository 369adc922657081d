-- uses: deal_ranking, sku_scores
WITH skus AS (
    SELECT sku, score, place, ceil(count(*) OVER () / 10) AS top_count
    FROM sku_scores
    WHERE side = 'new'
)
SELECT
    campaign_name,
    count(*) AS sku_count,
    count(*) FILTER (place <= top_count) AS top_skus,
    top_skus / max(top_count) AS top_coverage,
    avg(score) AS mean_score,
    max(score) AS best_score
FROM (SELECT DISTINCT campaign_name, sku FROM deal_ranking)
JOIN skus USING (sku)
GROUP BY campaign_name
