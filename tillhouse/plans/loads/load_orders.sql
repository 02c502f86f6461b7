WITH verdicts AS (
    SELECT *, coalesce(fault, if(orphaned, 'foreign_key', 'loaded')) AS outcome
    FROM linked_inserts
    WHERE table_name = 'orders'
),
loaded AS (
    SELECT
        row_id,
        (SELECT coalesce(max(orderid), 0) FROM shop_orders)
            + row_number() OVER (ORDER BY row_id) AS orderid,
        customerid,
        cell['order_date']::DATE AS order_date,
        cell['order_status'] AS order_status,
        cell['payment_method'] AS payment_method
    FROM verdicts
    WHERE outcome = 'loaded'
)
FROM (SELECT row_id, outcome FROM verdicts) LEFT JOIN loaded USING (row_id)
