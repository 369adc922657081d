-- uses: standard_scores, deal_weights
WITH scored AS (
    SELECT metric_name, value, sum(weight * overall ORDER BY metric_name) OVER own_row AS score
    FROM standard_scores
    WHERE side = 'new'
    WINDOW own_row AS (PARTITION BY row_no)
)
SELECT
    metric_name,
    weight,
    count(value) AS row_count,
    avg(value) AS mean_value,
    stddev_samp(value) * (min(value) < max(value))::INT AS std_value,
    min(value) AS min_value,
    max(value) AS max_value,
    CASE WHEN min(value) < max(value) AND min(score) < max(score) THEN corr(value, score) END
        AS score_correlation
FROM deal_weights LEFT JOIN scored USING (metric_name)
GROUP BY metric_name, weight
