SELECT
    category_name, productid, product_name, product_price, original_price, manufacturer, total_sale,
    row_number() OVER (PARTITION BY category_name ORDER BY total_sale DESC, productid)
        AS sort_position
FROM catalogue
WHERE category_name IN (SELECT arg_text FROM shop_calls WHERE function_name = 'bestseller')
