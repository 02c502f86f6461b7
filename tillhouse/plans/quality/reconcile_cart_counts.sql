SELECT
    customerid,
    cart_count AS running_cart_count,
    count(productid) AS recomputed_cart_count,
    running_cart_count - recomputed_cart_count AS drift
FROM moved_carts LEFT JOIN final_carts USING (customerid)
GROUP BY customerid, cart_count
HAVING drift <> 0
