WITH reviews AS (
    SELECT DISTINCT submission_id, ts, customerid, productid
    FROM review_submissions
    WHERE op = 'INSERT'
),
order_events AS (
    FROM order_images UNION ALL BY NAME SELECT 1 AS sign, * FROM shop_orders
),
line_events AS (
    FROM line_images UNION ALL BY NAME SELECT 1 AS sign, * FROM shop_orderlines
),
candidates AS (
    SELECT reviews.*, orderid
    FROM reviews
    JOIN (
        SELECT DISTINCT orderid, customerid, productid
        FROM order_events JOIN line_events USING (orderid)
    ) USING (customerid, productid)
),
orders_then AS (
    SELECT submission_id, orderid, order_date
    FROM candidates c JOIN order_events e USING (orderid)
    WHERE e.ts IS NULL OR e.ts <= c.ts
    QUALIFY row_number() OVER (PARTITION BY submission_id, orderid ORDER BY seq DESC, sign DESC) = 1
        AND sign = 1 AND order_status = 'delivered' AND e.customerid = c.customerid
),
lines_then AS (
    SELECT submission_id, orderid
    FROM candidates c JOIN line_events e USING (orderid, productid)
    WHERE e.ts IS NULL OR e.ts <= c.ts
    QUALIFY row_number() OVER (PARTITION BY submission_id, orderid ORDER BY seq DESC, sign DESC) = 1
        AND sign = 1
)
SELECT submission_id, count(order_date) > 0 AS accepted, min(order_date) AS purchased_date
FROM reviews
LEFT JOIN (FROM orders_then JOIN lines_then USING (submission_id, orderid)) USING (submission_id)
GROUP BY ALL
