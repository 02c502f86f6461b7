WITH keys AS (
    SELECT table_name, sent AS row_key, row_id FROM insert_values WHERE column_name = 'username'
    UNION ALL
    SELECT
        table_name, if(table_name = 'orderlines', orderid, customerid) || ':' || productid, row_id
    FROM inserts
    WHERE table_name IN ('orderlines', 'cartlines', 'feedback')
    UNION ALL
    SELECT 'customers', username, NULL FROM shop_customers
    UNION ALL
    SELECT 'orderlines', orderid || ':' || productid, NULL FROM shop_orderlines
    UNION ALL
    SELECT 'cartlines', customerid || ':' || productid, NULL FROM shop_cartlines
    UNION ALL
    SELECT 'feedback', customerid || ':' || productid, NULL FROM shop_feedback
)
SELECT
    table_name, row_key,
    count(*) - count(row_id) AS stored_rows,
    count(row_id) AS sent_rows,
    min(row_id) AS first_row_id
FROM keys
WHERE row_key IS NOT NULL
GROUP BY table_name, row_key
HAVING count(row_id) > 0 AND count(*) > 1
