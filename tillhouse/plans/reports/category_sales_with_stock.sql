SELECT
    productid, product_name, product_price, original_price, manufacturer, total_sale, stock,
    row_number() OVER (ORDER BY total_sale, productid) AS sort_position
FROM catalogue
WHERE category_name = 'Accessory'
