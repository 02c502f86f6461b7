SELECT productid, product_name, product_price, total_sale, stock
FROM stocked
WHERE manufacturer = 'Velmoq'
QUALIFY rank() OVER (ORDER BY product_price) = 1
