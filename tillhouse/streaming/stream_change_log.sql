SELECT
    orderid, customerid, order_status,
    coalesce(order_price, 0) AS order_price,
    coalesce(order_count, 0) AS order_count
FROM final_orders LEFT JOIN running_totals USING (orderid)
