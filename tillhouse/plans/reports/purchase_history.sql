SELECT
    username, orderid, order_date, order_count, order_price, order_status, payment_method,
    row_number() OVER (PARTITION BY username ORDER BY order_date DESC, orderid) AS sort_position
FROM totalled JOIN shop_customers USING (customerid)
WHERE username IN (SELECT arg_text FROM shop_calls WHERE function_name = 'purchase_history')
