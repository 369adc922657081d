SELECT sku FROM sku_dim WHERE is_visible = 1 AND is_purchasable = 1 AND stock_available > 0
