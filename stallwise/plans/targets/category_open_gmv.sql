-- uses: snapshot_lines
WITH waits AS (
    SELECT
        cat1,
        gmv * exchange_rate AS amount,
        is_fulfilled = 1 AND fulfillment_create_date < TIMESTAMP '2024-03-15' AS is_done,
        if(is_done, fulfillment_create_date::DATE, DATE '2024-03-14') AS last_seen,
        greatest(last_seen - order_create_date::DATE, 0) AS waited
    FROM snapshot_lines
    WHERE (is_fulfilled = 0 OR is_fulfilled = 1 AND fulfillment_create_date IS NOT NULL)
        AND payment_method IS NOT NULL
        AND cat1 NOT LIKE '%Test%'
        AND order_create_date < TIMESTAMP '2024-03-15'
),
rates AS (
    SELECT
        cat1, waited,
        count(*) FILTER (is_done) / sum(count(*)) OVER (PARTITION BY cat1 ORDER BY -waited) AS rate
    FROM waits
    GROUP BY cat1, waited
),
chances AS (
    SELECT own.cat1, own.waited, 1 - product(1 - later.rate) AS chance
    FROM rates own
    JOIN rates later ON later.cat1 = own.cat1 AND later.waited > own.waited
    GROUP BY own.cat1, own.waited
)
SELECT
    cat1,
    count(*) FILTER (NOT is_done) AS open_lines,
    coalesce(sum(amount) FILTER (NOT is_done), 0) AS open_gmv,
    coalesce(sum(chance) FILTER (NOT is_done), 0) AS expected_lines,
    coalesce(sum(chance * amount) FILTER (NOT is_done), 0) AS expected_gmv
FROM waits
LEFT JOIN chances USING (cat1, waited)
GROUP BY cat1
