SELECT orderid, order_price, order_count FROM totalled
