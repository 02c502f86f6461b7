WITH lines AS (
    SELECT orderid, productid, count(*) OVER (PARTITION BY productid) AS support
    FROM shop_orderlines
)
SELECT
    a.productid,
    row_number() OVER (PARTITION BY a.productid ORDER BY count(*) DESC, b.productid)::INTEGER
        AS sort_position,
    b.productid AS other_productid,
    count(*) AS shared_orders,
    shared_orders / a.support AS confidence,
    confidence / (b.support / (SELECT count(DISTINCT orderid) FROM lines)) AS lift
FROM lines a JOIN lines b ON a.orderid = b.orderid AND a.productid <> b.productid
GROUP BY a.productid, b.productid, a.support, b.support
QUALIFY sort_position <= 5
