-- uses: target_sales, next_targets
WITH RECURSIVE scaled AS (
    SELECT 0 AS step, cat1, cat2, cat3, business_type, sum(gmv) AS base_gmv, base_gmv::DOUBLE AS gmv
    FROM target_sales
    GROUP BY cat1, cat2, cat3, business_type
    HAVING base_gmv > 0
    UNION ALL
    SELECT
        step + 1, cat1, cat2, cat3, business_type, base_gmv,
        gmv * coalesce(target::DOUBLE / sum(gmv) OVER (PARTITION BY target_name), 1)
    FROM scaled
    LEFT JOIN next_targets
        ON target_kind = ['business_type', 'cat1'][step % 2 + 1]
        AND target_name = [business_type, cat1][step % 2 + 1]
    WHERE step < 40
)
SELECT cat1, cat2, cat3, business_type, base_gmv, gmv AS balanced_gmv FROM scaled WHERE step = 40
