SELECT productid, product_name, product_price, total_sale, stock
FROM stocked
WHERE contains(lower(product_name), 'uslab') AND display_size > 10
