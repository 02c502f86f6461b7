WITH moves AS (
    SELECT orderid, units * product_price AS amount, sign
    FROM line_images JOIN priced USING (productid)
    UNION ALL
    SELECT orderid, 0, 0 FROM shop_orders
)
SELECT
    orderid,
    (coalesce(any_value(order_price), 0) + sum(amount))::BIGINT AS order_price,
    (coalesce(any_value(order_count), 0) + sum(sign))::BIGINT AS order_count
FROM moves LEFT JOIN line_totals USING (orderid)
GROUP BY orderid
