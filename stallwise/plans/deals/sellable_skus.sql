-- uses: sellable_rows
SELECT sku, count(*) AS sellable_rows FROM sellable_rows GROUP BY sku
