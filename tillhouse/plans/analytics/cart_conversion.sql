WITH buyers AS (
    SELECT orderid, customerid
    FROM ((FROM order_images WHERE op = 'INSERT') UNION ALL BY NAME FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY seq NULLS FIRST) = 1
),
purchases AS (
    SELECT customerid, productid, ts
    FROM line_images JOIN buyers USING (orderid)
    WHERE op = 'INSERT'
)
SELECT
    a.productid,
    count(DISTINCT seq) AS adds,
    count(DISTINCT seq) FILTER (p.ts BETWEEN a.ts AND a.ts + INTERVAL 24 HOUR) AS converted,
    converted / adds AS conversion_rate
FROM cart_images a LEFT JOIN purchases p USING (customerid, productid)
WHERE op = 'INSERT'
GROUP BY a.productid
