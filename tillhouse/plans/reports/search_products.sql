SELECT keyword, productid, product_name, product_price, discount, original_price
FROM (SELECT DISTINCT arg_text AS keyword FROM shop_calls WHERE function_name = 'search')
JOIN priced ON product_name ILIKE ('%' || keyword || '%') ESCAPE '\'
