WITH RECURSIVE occurrences (products, orderid) AS (
    SELECT [productid], orderid
    FROM shop_orderlines
    QUALIFY count(*) OVER (PARTITION BY productid) >= 20
    UNION ALL
    SELECT list_append(products, productid), orderid
    FROM occurrences JOIN shop_orderlines USING (orderid)
    WHERE productid > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, productid) >= 20
)
SELECT
    array_to_string(products, ',') AS product_set,
    len(products)::INTEGER AS set_size,
    count(*) AS baskets
FROM occurrences
WHERE len(products) > 1
GROUP BY products
