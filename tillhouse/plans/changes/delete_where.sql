SELECT
    orderid, productid, quantity,
    if(order_status = 'new order' AND order_date < DATE '2023-06-01', 'deleted', 'kept') AS outcome
FROM shop_orderlines LEFT JOIN shop_orders USING (orderid)
