-- uses: snapshot_lines
WITH RECURSIVE kept AS (
    SELECT buyer_id, voucher_code, voucher_discount * exchange_rate AS cost
    FROM snapshot_lines
    WHERE buyer_id IS NOT NULL AND voucher_code LIKE 'REF%'
),
-- Every buyer passes the smallest id seen so far on to the other users of the same codes.
labels(buyer_id, ring_id) USING KEY (buyer_id) AS (
    SELECT DISTINCT buyer_id, buyer_id FROM kept
    UNION ALL
    SELECT kept.buyer_id, min(codes.ring_id)
    FROM (
        SELECT voucher_code, min(ring_id) AS ring_id
        FROM labels JOIN kept USING (buyer_id)
        GROUP BY voucher_code
    ) AS codes
    JOIN kept USING (voucher_code)
    JOIN recurring.labels AS known ON known.buyer_id = kept.buyer_id
    WHERE codes.ring_id < known.ring_id
    GROUP BY kept.buyer_id
),
rings AS (
    SELECT
        ring_id,
        count(DISTINCT buyer_id) AS ring_buyers,
        count(DISTINCT voucher_code) AS ring_codes,
        count(*) AS ring_lines,
        coalesce(sum(cost), 0) AS ring_voucher_cost
    FROM kept JOIN labels USING (buyer_id)
    GROUP BY ring_id
)
SELECT * FROM labels JOIN rings USING (ring_id)
