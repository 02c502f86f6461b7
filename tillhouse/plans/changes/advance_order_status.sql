WITH steps (step, old_status, new_status) AS (
    VALUES
        (1, 'new order', 'order placed'),
        (2, 'order placed', 'in transit'),
        (3, 'in transit', 'delivered')
)
SELECT orderid, taken.*
FROM shop_orders
JOIN steps entered ON order_status = entered.old_status
JOIN steps taken ON taken.step >= entered.step
