SELECT productid, product_name, product_price, original_price, manufacturer, total_sale, stock
FROM stocked
WHERE stock = 0
