-- uses: sku_scores
WITH ranks AS (
    SELECT *, rank() OVER (PARTITION BY side ORDER BY score DESC) AS rank FROM sku_scores
)
SELECT
    sku,
    earlier.score AS old_score,
    later.score AS new_score,
    earlier.rank AS old_rank,
    later.rank AS new_rank,
    old_rank - new_rank AS rank_change,
    CASE
        WHEN old_rank IS NULL THEN 'entered'
        WHEN new_rank IS NULL THEN 'left'
        ELSE ['down', 'same', 'up'][sign(rank_change) + 2]
    END AS movement
FROM (SELECT * FROM ranks WHERE side = 'old') AS earlier
FULL JOIN (SELECT * FROM ranks WHERE side = 'new') AS later USING (sku)
