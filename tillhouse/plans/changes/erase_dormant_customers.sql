WITH dormant AS (
    SELECT customerid FROM shop_customers
    INTERSECT SELECT customerid FROM shop_orders
    EXCEPT SELECT customerid FROM shop_orders
    WHERE order_status IS DISTINCT FROM 'delivered' OR order_date >= DATE '2022-07-01'
)
SELECT 'customers' AS table_name, customerid::VARCHAR AS row_key, customerid, 'deleted' AS outcome
FROM dormant
UNION ALL
SELECT child_table, row_key, customerid, if(child_table = 'orders', 'detached', 'deleted')
FROM links JOIN dormant ON parent_table = 'customers' AND parent_id = customerid
