-- uses: sku_scores, snapshot_lines
WITH past_sales AS (
    SELECT
        regexp_replace(snapshot_lines.sku, '^[[:space:]()'',]+|[()'',]', '', 'g') AS sku,
        coalesce(sum(nmv * exchange_rate), 0) AS past_nmv
    FROM snapshot_lines
    WHERE is_fulfilled = 1 AND b2b = 0
        AND fulfillment_create_date::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'
    GROUP BY 1
),
places AS (
    SELECT 'deal_score' AS ranked_by, sku, place FROM sku_scores WHERE side = 'past'
    UNION ALL
    SELECT 'nmv_alone', sku, row_number() OVER (ORDER BY past_nmv DESC, sku)
    FROM sku_scores JOIN past_sales USING (sku)
    WHERE side = 'past'
),
bands AS (
    SELECT *, ceil(10 * place / count(*) OVER (PARTITION BY ranked_by))::BIGINT AS band FROM places
),
outcomes AS (
    SELECT
        regexp_replace(snapshot_lines.sku, '^[[:space:]()'',]+|[()'',]', '', 'g') AS sku,
        sum(nmv * exchange_rate) AS nmv
    FROM snapshot_lines
    WHERE is_fulfilled = 1 AND b2b = 0
        AND fulfillment_create_date::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-14'
    GROUP BY 1
)
SELECT
    ranked_by,
    band,
    count(*) AS sku_count,
    count(*) FILTER (nmv > 0) AS selling_skus,
    coalesce(sum(nmv), 0) AS later_nmv,
    sum(later_nmv) OVER (PARTITION BY ranked_by ORDER BY band)
        / nullif(sum(later_nmv) OVER (PARTITION BY ranked_by), 0) AS cumulative_share
FROM bands LEFT JOIN outcomes USING (sku)
GROUP BY ranked_by, band
