SELECT 1 AS report, count(*) AS row_count
FROM catalogue
WHERE (category_name, display_size, memory) = ('Laptop', 15.6, 8) AND product_price <= 20000000
UNION ALL
SELECT 2, count(*) FROM catalogue WHERE category_name = 'Smartwatch'
UNION ALL
SELECT 3, count(*)
FROM shop_feedback JOIN shop_customers USING (customerid) JOIN shop_products USING (productid)
WHERE product_name = 'Tarnuvi Pleat X4 5G'
UNION ALL
SELECT 4, count(*) FROM shop_categories
UNION ALL
SELECT 5, count(*)
FROM (FROM priced WHERE manufacturer = 'Velmoq' QUALIFY rank() OVER (ORDER BY product_price) = 1)
UNION ALL
SELECT 6, count(*) FROM catalogue WHERE category_name = 'Laptop'
UNION ALL
SELECT 7, count(*) FROM priced WHERE contains(lower(product_name), 'uslab') AND display_size > 10
UNION ALL
SELECT 8, count(*) FROM catalogue WHERE category_name = 'Accessory'
UNION ALL
SELECT 9, count(*) FROM stocked WHERE stock = 0
UNION ALL
SELECT 10, count(*)
FROM (FROM totalled QUALIFY rank() OVER (ORDER BY order_price DESC) = 1)
WHERE strftime(order_date, '%Y-%m') = '2023-05'
