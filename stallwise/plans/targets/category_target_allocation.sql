-- uses: target_sales, next_targets
WITH paths AS (
    SELECT cat1, cat2, cat3, sum(gmv) AS base_gmv, (base_gmv * 1000000)::HUGEINT AS weight
    FROM target_sales
    GROUP BY cat1, cat2, cat3
    HAVING base_gmv > 0
),
targets AS (
    SELECT target_name AS cat1, (target * 100)::HUGEINT AS target_cents
    FROM next_targets
    WHERE target_kind = 'cat1'
),
shares AS (
    SELECT *,
        coalesce(target_cents * weight // sum(weight) OVER category, target_cents) AS cents,
        target_cents * weight % sum(weight) OVER category AS remainder
    FROM targets LEFT JOIN paths USING (cat1)
    WINDOW category AS (PARTITION BY cat1)
),
topped_up AS (
    SELECT *,
        row_number() OVER (category ORDER BY remainder DESC, cat2, cat3)
            <= target_cents - sum(cents) OVER category AS gets_a_cent
    FROM shares
    WINDOW category AS (PARTITION BY cat1)
)
SELECT
    cat1, cat2, cat3,
    coalesce(base_gmv, 0) AS base_gmv,
    (cents + gets_a_cent::INT)::DECIMAL(35, 0) * 0.01 AS allocated_gmv
FROM topped_up
