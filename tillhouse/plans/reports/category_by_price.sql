SELECT
    productid, product_name, product_price, original_price, manufacturer, total_sale,
    row_number() OVER (ORDER BY product_price, productid) AS sort_position
FROM catalogue
WHERE category_name = 'Laptop'
