SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    orderid, customerid, order_price, order_count
FROM totalled
QUALIFY order_price = max(order_price) OVER (PARTITION BY order_month)
