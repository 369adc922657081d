-- uses: sellable_rows
WITH counts AS (
    SELECT
        sku,
        count(*) FILTER (source = 'dim') AS dim_rows,
        count(*) FILTER (source = 'sellable') AS sellable_rows,
        count(*) FILTER (source = 'trade') AS trade_rows,
        count(*) FILTER (source = 'traffic') AS traffic_rows,
        count(*) FILTER (source = 'campaign') AS campaign_rows
    FROM (
        SELECT sku, 'dim' AS source FROM sku_dim
        UNION ALL SELECT sku, 'sellable' FROM sellable_rows
        UNION ALL SELECT sku, 'trade' FROM trade_daily WHERE ds = '20240314'
        UNION ALL SELECT sku, 'traffic' FROM sku_traffic_daily WHERE sku IS NOT NULL
        UNION ALL SELECT sku, 'campaign' FROM campaign_sku_dim
    )
    GROUP BY sku
)
SELECT
    sku,
    CASE
        WHEN dim_rows = 0 THEN 'missing' WHEN sellable_rows > 1 THEN 'multiplies' ELSE 'repeated'
    END AS problem,
    * EXCLUDE (sku),
    if(problem = 'multiplies', trade_rows * (sellable_rows - 1), 0) AS surplus_rows
FROM counts
WHERE dim_rows <> 1
