WITH sold AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month, categoryid, productid, product_name,
        sum(quantity)::BIGINT AS units
    FROM shop_orderlines JOIN shop_orders USING (orderid) JOIN shop_products USING (productid)
    GROUP BY ALL
)
SELECT
    order_month, categoryid,
    row_number() OVER (PARTITION BY order_month, categoryid ORDER BY units DESC, productid)::INTEGER
        AS sort_position,
    productid, product_name, units
FROM sold
QUALIFY sort_position <= 10
