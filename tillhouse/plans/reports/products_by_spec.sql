SELECT productid, product_name, product_price, original_price, manufacturer, total_sale
FROM catalogue
WHERE (category_name, display_size, memory) = ('Laptop', 15.6, 8) AND product_price <= 20000000
