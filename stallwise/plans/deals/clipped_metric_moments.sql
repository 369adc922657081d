-- uses: standard_scores, deal_weights
WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, metric_name, value FROM standard_scores WHERE side = 'new'
    UNION ALL
    SELECT pass + 1, metric_name, value
    FROM remaining
    WHERE pass < 30
    WINDOW metric AS (PARTITION BY metric_name)
    QUALIFY min(value) OVER metric = max(value) OVER metric
        OR abs(value - avg(value) OVER metric) <= 3 * stddev_samp(value) OVER metric
),
passes AS (
    SELECT
        metric_name, pass, count(*) AS kept, avg(value) AS mean,
        stddev_samp(value) * (min(value) < max(value))::INT AS std
    FROM remaining
    GROUP BY metric_name, pass
)
SELECT
    metric_name,
    greatest(count(DISTINCT kept) - 1, 0)::INT AS round_count,
    coalesce(min(kept), 0) AS kept_rows,
    coalesce(max(kept) - min(kept), 0) AS dropped_rows,
    max(mean) FILTER (pass = 30) AS mean_value,
    max(std) FILTER (pass = 30) AS std_value
FROM deal_weights LEFT JOIN passes USING (metric_name)
GROUP BY metric_name
