WITH good_categories AS (
    FROM shop_categories WHERE length(rtrim(category_name, ' ')) <= 50
),
good_products AS (
    FROM priced SEMI JOIN good_categories USING (categoryid)
    WHERE list_max([length(rtrim(t, ' ')) FOR t IN [product_name, chip, manufacturer]]) <= 50
        AND import_price < original_price
        AND discount BETWEEN 0 AND 99
),
good_customers AS (
    FROM shop_customers
    WHERE list_max([
            length(rtrim(t, ' '))
            FOR t IN [first_name, last_name, address, email, username, password]
        ]) <= 50
        AND list_max([length(rtrim(t, ' ')) FOR t IN [bank_name, bank_account, '']]) <= 15
        AND length(rtrim(phone, ' ')) <= 10
        AND coalesce(rtrim(gender, ' '), 'F') IN ('F', 'M')
),
good_orders AS (
    FROM shop_orders
    WHERE (customerid IS NULL OR customerid IN (SELECT customerid FROM good_customers))
        AND coalesce(order_status, 'new order')
            IN ('new order', 'order placed', 'in transit', 'delivered')
        AND payment_method IN ('COD', 'bank transfer')
),
good_lines AS (
    FROM shop_orderlines JOIN good_orders USING (orderid) JOIN good_products USING (productid)
    WHERE quantity > 0
),
good_carts AS (
    FROM shop_cartlines JOIN good_customers USING (customerid) JOIN good_products USING (productid)
    WHERE quantity > 0
),
good_feedback AS (
    SELECT min(order_date) - DATE '1970-01-01' AS purchase_day
    FROM shop_feedback JOIN good_lines USING (customerid, productid)
    WHERE order_status = 'delivered'
        AND rate BETWEEN 1 AND 5
        AND length(rtrim(coalesce(comments, ''), ' ')) <= 200
        AND coalesce(media1, 'image') IN ('image', 'video')
        AND coalesce(media2, 'image') IN ('image', 'video')
    GROUP BY customerid, productid
),
sizes (table_name, loaded, sent) AS (
    SELECT 'categories', count(*), (SELECT count(*) FROM shop_categories) FROM good_categories
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM shop_products) FROM good_products
    UNION ALL
    SELECT 'customers', count(*), (SELECT count(*) FROM shop_customers) FROM good_customers
    UNION ALL SELECT 'orders', count(*), (SELECT count(*) FROM shop_orders) FROM good_orders
    UNION ALL SELECT 'orderlines', count(*), (SELECT count(*) FROM shop_orderlines) FROM good_lines
    UNION ALL SELECT 'cartlines', count(*), (SELECT count(*) FROM shop_cartlines) FROM good_carts
    UNION ALL SELECT 'feedback', count(*), (SELECT count(*) FROM shop_feedback) FROM good_feedback
),
totals (table_name, measure, total) AS (
    SELECT table_name, 'loaded', loaded FROM sizes
    UNION ALL SELECT table_name, 'rejected', sent - loaded FROM sizes
    UNION ALL SELECT 'products', 'product_price', sum(product_price) FROM good_products
    UNION ALL SELECT 'products', 'total_sale', sum(quantity) FROM good_lines
    UNION ALL SELECT 'products', 'stock', sum(opening_stock) FROM good_products
    UNION ALL
    SELECT 'products', 'stock', -sum(quantity) FROM good_lines WHERE opening_stock IS NOT NULL
    UNION ALL SELECT 'orders', 'order_price', sum(quantity * product_price) FROM good_lines
    UNION ALL SELECT 'orders', 'order_count', count(*) FROM good_lines
    UNION ALL SELECT 'customers', 'cart_count', count(*) FROM good_carts
    UNION ALL
    SELECT 'customers', 'total_paid', sum(quantity * product_price)
    FROM good_lines
    WHERE order_status = 'delivered' AND customerid IS NOT NULL
    UNION ALL SELECT 'feedback', 'purchased_date', sum(purchase_day) FROM good_feedback
)
SELECT table_name, measure, coalesce(sum(total), 0)::BIGINT AS total FROM totals GROUP BY ALL
