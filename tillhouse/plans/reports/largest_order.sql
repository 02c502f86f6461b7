SELECT *
FROM totalled
QUALIFY rank() OVER (ORDER BY order_price DESC) = 1 AND strftime(order_date, '%Y-%m') = '2023-05'
