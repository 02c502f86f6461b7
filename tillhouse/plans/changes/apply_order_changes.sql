SELECT orderid, coalesce(order_price, 0) AS order_price, coalesce(order_count, 0) AS order_count
FROM (SELECT orderid FROM shop_orders UNION SELECT orderid FROM valued_images)
LEFT JOIN running_totals USING (orderid)
