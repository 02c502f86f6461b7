WITH events AS (
    SELECT
        *,
        CASE table_name
            WHEN 'orderlines' THEN [orderid, productid]
            WHEN 'cartlines' THEN [customerid, productid]
            WHEN 'orders' THEN [orderid]
            ELSE [productid]
        END AS row_key,
        CASE table_name
            WHEN 'orders' THEN json_array(customerid, order_date, order_status, payment_method)
            WHEN 'products' THEN json_array(discount, original_price, import_price)
            ELSE json_array(quantity)
        END AS content
    FROM (
        FROM images
        UNION ALL BY NAME SELECT 'orderlines' AS table_name, 1 AS sign, * FROM shop_orderlines
        UNION ALL BY NAME SELECT 'cartlines' AS table_name, 1 AS sign, * FROM shop_cartlines
        UNION ALL BY NAME SELECT 'orders' AS table_name, 1 AS sign, * FROM shop_orders
        UNION ALL BY NAME SELECT 'products' AS table_name, 1 AS sign, * FROM shop_products
    )
),
judged AS (
    SELECT
        seq, table_name, sign,
        lag(if(sign = 1, content, NULL))
            OVER (PARTITION BY table_name, row_key ORDER BY seq NULLS FIRST, sign) AS held,
        CASE
            WHEN sign = -1 AND held IS NULL THEN 'missing_row'
            WHEN sign = -1 AND held <> content THEN 'stale_image'
            WHEN sign = 1 AND held IS NOT NULL THEN 'key_taken'
        END AS problem
    FROM events
)
SELECT seq, table_name, arg_min(problem, sign) AS problem
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
UNION
SELECT seq, table_name, 'malformed' FROM shop_changes ANTI JOIN changes USING (seq)
