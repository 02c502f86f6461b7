WITH targets AS (
    SELECT
        orderid, productid AS old_productid, quantity AS old_quantity,
        (SELECT min(productid) FROM shop_products WHERE product_name = 'Velmoq Cable B2')
            AS substitute,
        count(*) OVER (PARTITION BY orderid) AS rivals
    FROM shop_orderlines JOIN shop_orders USING (orderid) JOIN shop_products USING (productid)
    WHERE product_name = 'Qessal Cable K1' AND order_status <> 'delivered'
),
judged AS (
    SELECT t.*, rivals > 1 OR held.quantity IS NOT NULL AS clash
    FROM targets t
    LEFT JOIN shop_orderlines held ON (held.orderid, held.productid) = (t.orderid, substitute)
    WHERE substitute IS NOT NULL
)
SELECT
    orderid, old_productid, old_quantity,
    if(clash, old_productid, substitute) AS productid,
    if(clash, old_quantity, 5)::SMALLINT AS quantity,
    if(clash, 'conflict', 'updated') AS outcome
FROM judged
