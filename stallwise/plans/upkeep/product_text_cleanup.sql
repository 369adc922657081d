SELECT *, count(*) OVER (PARTITION BY clean_name) AS spelling_count
FROM (
    SELECT
        product_name,
        regexp_replace(product_name, '^[[:space:]()'',]+|[()'',]', '', 'g') AS clean_name,
        clean_name <> product_name AS is_changed,
        count(DISTINCT sku) AS sku_count
    FROM sku_dim
    WHERE product_name IS NOT NULL
    GROUP BY product_name
)
