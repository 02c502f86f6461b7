WITH delivered AS (
    SELECT orderid, customerid, order_status <> 'delivered' AS swept
    FROM shop_orders
    WHERE order_status IN ('new order', 'order placed', 'in transit', 'delivered')
),
credits AS (
    SELECT
        customerid,
        count(DISTINCT orderid) FILTER (swept) AS orders_swept,
        sum(quantity * product_price) FILTER (swept) AS credited,
        sum(quantity * product_price) AS total_paid
    FROM delivered LEFT JOIN final_lines USING (orderid) LEFT JOIN priced USING (productid)
    GROUP BY ALL
),
passed AS (
    SELECT customerid, count(DISTINCT submission_id) AS reviews_passed
    FROM delivered
    JOIN final_lines USING (orderid)
    JOIN review_submissions USING (customerid, productid)
    WHERE op = 'INSERT'
    GROUP BY ALL
)
SELECT
    customerid,
    coalesce(orders_swept, 0) AS orders_swept,
    coalesce(credited, 0)::BIGINT AS credited,
    coalesce(total_paid, 0)::BIGINT AS total_paid,
    coalesce(reviews_passed, 0) AS reviews_passed
FROM shop_customers LEFT JOIN credits USING (customerid) LEFT JOIN passed USING (customerid)
