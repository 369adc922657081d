SELECT
    sku, is_visible, is_purchasable, stock_available, updated_at,
    (is_visible = 1 AND is_purchasable = 1 AND stock_available > 0) IS TRUE AS is_sellable
FROM sku_dim
QUALIFY row_number() OVER (
    PARTITION BY sku
    ORDER BY updated_at DESC NULLS LAST, stock_available NULLS FIRST, is_visible NULLS FIRST,
        is_purchasable NULLS FIRST
) = 1
