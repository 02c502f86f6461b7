SELECT
    orderid, productid, product_name, quantity, product_price,
    quantity * product_price AS subtotal_price
FROM shop_orderlines JOIN priced USING (productid)
WHERE orderid IN (SELECT arg_orderid FROM shop_calls WHERE function_name = 'detail_order')
