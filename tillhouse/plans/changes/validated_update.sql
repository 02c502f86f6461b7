WITH accessories AS (
    SELECT categoryid FROM shop_categories WHERE category_name = 'Accessory'
),
checked_products AS (
    SELECT
        *,
        if(original_price <= import_price OR discount NOT BETWEEN 0 AND 99, 'check', NULL) AS fault
    FROM shop_products
),
regrouped AS (
    FROM checked_products SEMI JOIN accessories USING (categoryid)
),
referenced AS (
    SELECT if(count(fault) OVER () > 0, categoryid, (SELECT min(categoryid) FROM accessories))
    FROM regrouped
),
lowered AS (
    SELECT
        * REPLACE (
            translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS username
        )
    FROM shop_customers
),
faults (statement_no, row_key, fault) AS (
    SELECT 1, productid::VARCHAR, fault FROM regrouped
    UNION ALL
    SELECT 2, categoryid::VARCHAR, CASE
        WHEN categoryid + 1000 IN (SELECT categoryid FROM shop_categories EXCEPT FROM accessories)
            THEN 'duplicate'
        WHEN categoryid IN (FROM referenced) THEN 'restrict'
    END
    FROM accessories
    UNION ALL
    SELECT 3, productid::VARCHAR, CASE
        WHEN length(rtrim(product_name || ' ' || chip, ' ')) > 50 THEN 'type'
        WHEN chip IS NULL THEN 'not_null'
        ELSE fault
    END
    FROM checked_products WHERE manufacturer = 'Velmoq'
    UNION ALL
    SELECT 4, orderid || ':' || productid, CASE
        WHEN quantity = -32768 THEN 'type'
        WHEN quantity <= 1 THEN 'check'
    END
    FROM shop_orderlines JOIN shop_orders USING (orderid) WHERE order_status = 'new order'
    UNION ALL
    SELECT 5, customerid::VARCHAR, CASE
        WHEN length(rtrim(username, ' ')) > 50 THEN 'type'
        WHEN gender NOT IN ('F', 'M') THEN 'check'
        WHEN count(*) OVER (PARTITION BY left(username, 50)) > 1 THEN 'duplicate'
    END
    FROM lowered
    UNION ALL
    SELECT 6, orderid::VARCHAR, CASE
        WHEN order_status NOT IN ('new order', 'order placed', 'in transit', 'delivered')
            OR payment_method NOT IN ('COD', 'bank transfer') THEN 'check'
        WHEN 0 NOT IN (SELECT customerid FROM shop_customers) THEN 'foreign_key'
    END
    FROM shop_orders WHERE customerid IS NULL
)
SELECT
    statement_no,
    row_key,
    coalesce(fault, if(count(fault) OVER (PARTITION BY statement_no) > 0, 'withheld', 'updated'))
        AS outcome
FROM faults
