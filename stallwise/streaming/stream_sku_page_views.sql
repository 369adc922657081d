SELECT sku, page_views, prior_views, page_views / nullif(prior_views, 0) AS view_factor, last_ds
FROM (
    SELECT
        sku,
        coalesce(sum(page_views) FILTER (ds >= '20240308'), 0)::BIGINT AS page_views,
        coalesce(sum(page_views) FILTER (ds BETWEEN '20240229' AND '20240307'), 0)::BIGINT
            AS prior_views,
        max(ds) AS last_ds
    FROM sku_traffic_daily
    WHERE sku IS NOT NULL
    GROUP BY sku
)
