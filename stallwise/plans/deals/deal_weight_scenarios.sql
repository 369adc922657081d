-- uses: standard_scores, sku_scores, deal_weights
WITH valid AS (
    SELECT profile_name
    FROM score_weights
    GROUP BY profile_name
    HAVING list(metric_name ORDER BY metric_name)
            = (SELECT list(metric_name ORDER BY metric_name) FROM deal_weights)
        AND count(weight) = 11
        AND sum(weight) = 1
),
rescored AS (
    SELECT profile_name, sku, row_no, sum(score_weights.weight * overall) AS row_score
    FROM valid
    JOIN score_weights USING (profile_name)
    JOIN standard_scores USING (metric_name)
    WHERE side = 'new'
    GROUP BY ALL
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY profile_name ORDER BY score DESC, sku) AS deal_rank
    FROM (SELECT profile_name, sku, round(max(row_score), 6) AS score FROM rescored GROUP BY ALL)
    QUALIFY deal_rank <= 100
)
SELECT best.*, place AS standard_rank FROM best JOIN sku_scores USING (sku) WHERE side = 'new'
