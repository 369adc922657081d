-- Each sku's best score in each day's ranking, and its place when ties go by sku.
-- uses: standard_scores
SELECT *, row_number() OVER (PARTITION BY side ORDER BY score DESC, sku) AS place
FROM (
    SELECT side, sku, round(max(row_score), 6) AS score
    FROM (
        SELECT side, sku, row_no, sum(weight * overall) AS row_score
        FROM standard_scores
        GROUP BY ALL
    )
    GROUP BY side, sku
)
