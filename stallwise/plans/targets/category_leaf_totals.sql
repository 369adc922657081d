-- uses: target_base
WITH own AS (
    SELECT
        3 - grouping(cat3)::INT AS cat_level, cat1, cat2, cat3, coalesce(sum(gmv), 0) AS own_gmv
    FROM target_base
    GROUP BY cat1, cat2, ROLLUP (cat3)
),
leaves AS (
    SELECT
        cat_level, cat1, cat2, cat3,
        count(*) OVER namesakes AS path_count,
        own_gmv,
        sum(own_gmv) OVER namesakes AS leaf_gmv
    FROM own
    WINDOW namesakes AS (PARTITION BY cat_level, coalesce(cat3, cat2))
)
SELECT *,
    own_gmv::DOUBLE / nullif(sum(own_gmv) OVER (PARTITION BY cat_level), 0) AS own_share,
    leaf_gmv::DOUBLE / nullif(sum(leaf_gmv) OVER (PARTITION BY cat_level), 0) AS sheet_share
FROM leaves
