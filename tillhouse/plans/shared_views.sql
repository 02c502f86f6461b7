-- Relations that the statements of several jobs start from.
WITH priced AS (
    SELECT *, (original_price // 100) * (100 - discount::BIGINT) AS product_price
    FROM shop_products
),
stocked AS (
    SELECT priced.*, coalesce(units, 0)::BIGINT AS total_sale, opening_stock - total_sale AS stock
    FROM priced
    LEFT JOIN (SELECT productid, sum(quantity) AS units FROM shop_orderlines GROUP BY ALL)
        USING (productid)
),
catalogue AS (
    SELECT * FROM stocked JOIN shop_categories USING (categoryid)
),
line_totals AS (
    SELECT orderid, sum(quantity * product_price)::BIGINT AS order_price, count(*) AS order_count
    FROM shop_orderlines JOIN priced USING (productid)
    GROUP BY ALL
),
totalled AS (
    SELECT o.*, coalesce(t.order_price, 0) AS order_price, coalesce(t.order_count, 0) AS order_count
    FROM shop_orders o LEFT JOIN line_totals t USING (orderid)
),
accounts AS (
    SELECT
        customerid,
        (SELECT count(*) FROM shop_cartlines l WHERE l.customerid = c.customerid) AS cart_count,
        (
            SELECT coalesce(sum(order_price), 0)::BIGINT
            FROM totalled o
            WHERE o.customerid = c.customerid AND order_status = 'delivered'
        ) AS total_paid
    FROM shop_customers c
),
first_purchases AS (
    SELECT customerid, productid, min(order_date) AS purchased_date
    FROM shop_orders JOIN shop_orderlines USING (orderid)
    WHERE order_status = 'delivered'
    GROUP BY ALL
),
parents AS (
    SELECT 'categories' AS parent_table, categoryid AS parent_id FROM shop_categories
    UNION ALL SELECT 'products', productid FROM shop_products
    UNION ALL SELECT 'customers', customerid FROM shop_customers
    UNION ALL SELECT 'orders', orderid FROM shop_orders
),
links (child_table, row_key, column_name, parent_table, parent_id) AS (
    SELECT 'products', productid::VARCHAR, 'categoryid', 'categories', categoryid FROM shop_products
    UNION ALL
    SELECT 'orders', orderid::VARCHAR, 'customerid', 'customers', customerid FROM shop_orders
    UNION ALL
    SELECT
        'orderlines', orderid || ':' || productid, unnest(['orderid', 'productid']),
        unnest(['orders', 'products']), unnest([orderid, productid])
    FROM shop_orderlines
    UNION ALL
    SELECT
        child, customerid || ':' || productid, unnest(['customerid', 'productid']),
        unnest(['customers', 'products']), unnest([customerid, productid])
    FROM (
        SELECT 'cartlines' AS child, customerid, productid FROM shop_cartlines
        UNION ALL
        SELECT 'feedback', customerid, productid FROM shop_feedback
    )
),

-- The insert log: every value as sent and as fitted, then every row with its first fault.
inserts AS (
    SELECT DISTINCT * FROM shop_inserts
),
insert_columns (table_name, column_name, kind, max_length, required, fallback) AS (
    VALUES
        ('categories', 'category_name', 'text', 50, true, NULL),
        ('products', 'categoryid', 'categories', NULL, true, NULL),
        ('products', 'product_name', 'text', 50, true, NULL),
        ('products', 'chip', 'text', 50, false, NULL),
        ('products', 'memory', 'int', NULL, false, NULL),
        ('products', 'storage', 'int', NULL, false, NULL),
        ('products', 'display_size', 'decimal', NULL, false, NULL),
        ('products', 'discount', 'int', NULL, true, '0'),
        ('products', 'original_price', 'bigint', NULL, true, NULL),
        ('products', 'import_price', 'bigint', NULL, true, NULL),
        ('products', 'manufacturer', 'text', 50, false, NULL),
        ('products', 'stock', 'bigint', NULL, false, '0'),
        ('customers', 'first_name', 'text', 50, true, NULL),
        ('customers', 'last_name', 'text', 50, true, NULL),
        ('customers', 'address', 'text', 50, true, NULL),
        ('customers', 'email', 'text', 50, false, NULL),
        ('customers', 'phone', 'text', 10, true, NULL),
        ('customers', 'bank_name', 'text', 15, false, NULL),
        ('customers', 'bank_account', 'text', 15, false, NULL),
        ('customers', 'username', 'text', 50, true, NULL),
        ('customers', 'password', 'text', 50, true, NULL),
        ('customers', 'dob', 'date', NULL, false, NULL),
        ('customers', 'gender', 'text', 1, false, NULL),
        ('customers', 'cart_count', 'bigint', NULL, false, '0'),
        ('orders', 'customerid', 'customers', NULL, false, NULL),
        ('orders', 'order_date', 'date', NULL, true, 'day sent'),
        ('orders', 'order_status', 'text', 30, false, 'new order'),
        ('orders', 'payment_method', 'text', 20, true, 'bank transfer'),
        ('orderlines', 'orderid', 'orders', NULL, true, NULL),
        ('orderlines', 'productid', 'products', NULL, true, NULL),
        ('orderlines', 'quantity', 'smallint', NULL, true, NULL),
        ('cartlines', 'customerid', 'customers', NULL, true, NULL),
        ('cartlines', 'productid', 'products', NULL, true, NULL),
        ('cartlines', 'quantity', 'int', NULL, true, NULL),
        ('feedback', 'customerid', 'customers', NULL, true, NULL),
        ('feedback', 'productid', 'products', NULL, true, NULL),
        ('feedback', 'rate', 'smallint', NULL, true, NULL),
        ('feedback', 'comments', 'text', 200, false, NULL),
        ('feedback', 'feedback_date', 'date', NULL, false, 'day sent'),
        ('feedback', 'media1', 'text', 50, false, NULL),
        ('feedback', 'media2', 'text', 50, false, NULL)
),
insert_cells AS (
    SELECT *, list_filter(cells, lambda c: c.col = column_name) AS named
    FROM inserts JOIN insert_columns USING (table_name)
),
insert_texts AS (
    SELECT
        * EXCLUDE (cells, named),
        coalesce(len(named), 0) = 0 AS omitted,
        CASE
            WHEN kind = 'categories' THEN categoryid::VARCHAR
            WHEN kind = 'products' THEN productid::VARCHAR
            WHEN kind = 'customers' THEN customerid::VARCHAR
            WHEN kind = 'orders' THEN orderid::VARCHAR
            WHEN NOT omitted THEN named[1].val
            WHEN fallback = 'day sent' THEN strftime(ts, '%Y-%m-%d')
            ELSE fallback
        END AS sent,
        trim(sent, ' ') AS bare
    FROM insert_cells
),
insert_values AS (
    SELECT
        *,
        CASE
            WHEN kind = 'text'
                THEN if(length(rtrim(sent, ' ')) <= max_length, left(sent, max_length), NULL)
            WHEN kind = 'date' AND regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare > '0001'
                THEN try(bare::DATE)::VARCHAR
            WHEN kind = 'decimal' AND regexp_full_match(bare, '[-+]?\d+(\.\d+)?')
                THEN try(bare::DECIMAL(30, 2)::DECIMAL(4, 2))::VARCHAR
            WHEN kind = 'date' OR NOT regexp_full_match(bare, '[-+]?\d+') THEN NULL
            WHEN kind = 'smallint' THEN try(bare::SMALLINT)::VARCHAR
            WHEN kind = 'int' THEN try(bare::INTEGER)::VARCHAR
            ELSE try(bare::BIGINT)::VARCHAR
        END AS fitted
    FROM insert_texts
),
screened_inserts AS (
    SELECT
        *,
        CASE
            WHEN misfit THEN 'type'
            WHEN gap THEN 'not_null'
            WHEN broken_checks <> [] THEN 'check'
        END AS fault
    FROM (
        SELECT
            *,
            list_filter([
                if(cell['gender'] NOT IN ('F', 'M'), 'gender', NULL),
                if(cell['cart_count']::BIGINT < 0, 'cart_count', NULL),
                if(cell['original_price']::BIGINT <= cell['import_price']::BIGINT,
                    'original_price', NULL),
                if(cell['discount']::BIGINT NOT BETWEEN 0 AND 99, 'discount', NULL),
                if(cell['order_status']
                    NOT IN ('new order', 'order placed', 'in transit', 'delivered'),
                    'order_status', NULL),
                if(cell['payment_method'] NOT IN ('COD', 'bank transfer'), 'payment_method', NULL),
                if(cell['quantity']::BIGINT <= 0, 'quantity', NULL),
                if(cell['rate']::BIGINT NOT BETWEEN 1 AND 5, 'rate', NULL),
                if(cell['media1'] NOT IN ('image', 'video'), 'media1', NULL),
                if(cell['media2'] NOT IN ('image', 'video'), 'media2', NULL)
            ], lambda rule: rule IS NOT NULL) AS broken_checks
        FROM (
            SELECT
                row_id, statement_id, ts, table_name, categoryid, customerid, orderid, productid,
                map(list(column_name), list(fitted)) AS cell,
                bool_or(sent IS NOT NULL AND fitted IS NULL) AS misfit,
                bool_or(required AND sent IS NULL) AS gap
            FROM insert_values
            GROUP BY ALL
        )
    )
),
linked_inserts AS (
    SELECT
        *,
        row_id IN (
            SELECT row_id
            FROM insert_values
            ANTI JOIN parents ON (kind, sent) = (parent_table, parent_id::VARCHAR)
            WHERE column_name IN ('categoryid', 'productid', 'customerid', 'orderid')
                AND sent IS NOT NULL
        ) AS orphaned
    FROM screened_inserts
),

-- The change log: its well-formed changes, their images as signed rows, and where they lead.
logged_images AS (
    SELECT
        seq, ts, table_name, op, -1 AS sign, old_orderid AS orderid, old_customerid AS customerid,
        old_productid AS productid, old_row.*
    FROM shop_changes
    WHERE op IN ('UPDATE', 'DELETE')
    UNION
    SELECT seq, ts, table_name, op, 1, new_orderid, new_customerid, new_productid, new_row.*
    FROM shop_changes
    WHERE op IN ('UPDATE', 'INSERT')
),
images AS (
    FROM logged_images
    QUALIFY bool_and(
        CASE table_name
            WHEN 'orderlines' THEN list_count([orderid, productid, quantity]) = 3
            WHEN 'cartlines' THEN list_count([customerid, productid, quantity]) = 3
            WHEN 'orders' THEN orderid || order_date::VARCHAR || payment_method IS NOT NULL
            WHEN 'products'
                THEN op = 'UPDATE'
                AND list_count([productid, discount, original_price, import_price]) = 4
            ELSE false
        END
    ) OVER (PARTITION BY seq)
    AND count(
        DISTINCT CASE table_name WHEN 'orders' THEN orderid WHEN 'products' THEN productid END
    ) OVER (PARTITION BY seq) < 2
),
changes AS (
    SELECT DISTINCT * FROM shop_changes SEMI JOIN images USING (seq)
),
line_images AS (
    SELECT seq, ts, op, sign, orderid, productid, quantity, sign * quantity::BIGINT AS units
    FROM images
    WHERE table_name = 'orderlines'
),
cart_images AS (
    SELECT seq, ts, op, sign, customerid, productid, quantity
    FROM images
    WHERE table_name = 'cartlines'
),
order_images AS (
    SELECT seq, ts, op, sign, orderid, customerid, order_date, order_status, payment_method
    FROM images
    WHERE table_name = 'orders'
),
deliveries AS (
    SELECT seq, ts, old_orderid AS orderid, old_customerid AS customerid
    FROM changes
    WHERE (table_name, op, new_row.order_status) = ('orders', 'UPDATE', 'delivered')
        AND coalesce(old_row.order_status, '') <> 'delivered'
),
repricings AS (
    SELECT
        seq, ts, new_productid AS productid, new_row.discount, new_row.original_price,
        (old_row.original_price // 100) * (100 - old_row.discount::BIGINT) AS old_price,
        (new_row.original_price // 100) * (100 - new_row.discount::BIGINT) AS product_price
    FROM changes
    WHERE table_name = 'products'
        AND (old_row.discount, old_row.original_price) <> (new_row.discount, new_row.original_price)
),
prices AS (
    SELECT
        productid, -1::BIGINT AS seq, -1e30::HUGEINT AS since,
        discount, original_price, product_price
    FROM priced
    UNION ALL
    SELECT productid, seq, seq, discount, original_price, product_price
    FROM repricings SEMI JOIN shop_products USING (productid)
),
valued_images AS (
    SELECT i.*, units * product_price AS amount
    FROM line_images i ASOF JOIN prices p ON i.productid = p.productid AND i.seq > p.since
),
final_lines AS (
    SELECT orderid, productid, quantity, seq AS last_seq
    FROM (FROM line_images UNION ALL BY NAME SELECT 1 AS sign, * FROM shop_orderlines)
    QUALIFY sign = 1
        AND row_number() OVER (PARTITION BY orderid, productid ORDER BY seq DESC, sign DESC) = 1
),
final_carts AS (
    SELECT customerid, productid, quantity, seq AS last_seq
    FROM (FROM cart_images UNION ALL BY NAME SELECT 1 AS sign, * FROM shop_cartlines)
    QUALIFY sign = 1
        AND row_number() OVER (PARTITION BY customerid, productid ORDER BY seq DESC, sign DESC) = 1
),
final_orders AS (
    SELECT orderid, customerid, order_date, order_status, payment_method, seq AS last_seq
    FROM (FROM order_images UNION ALL BY NAME SELECT 1 AS sign, * FROM shop_orders)
    QUALIFY sign = 1 AND row_number() OVER (PARTITION BY orderid ORDER BY seq DESC, sign DESC) = 1
),
running_totals AS (
    SELECT orderid, sum(order_price)::BIGINT AS order_price, sum(order_count)::BIGINT AS order_count
    FROM (FROM line_totals UNION ALL SELECT orderid, amount, sign FROM valued_images)
    GROUP BY orderid
),
moved_stock AS (
    SELECT
        productid,
        (s.total_sale + coalesce(sold, 0))::BIGINT AS total_sale,
        (s.stock - coalesce(sold, 0))::BIGINT AS stock
    FROM stocked s
    LEFT JOIN (SELECT productid, sum(units) AS sold FROM line_images GROUP BY ALL) USING (productid)
),
moved_carts AS (
    SELECT customerid, (any_value(cart_count) + coalesce(sum(sign), 0))::BIGINT AS cart_count
    FROM accounts LEFT JOIN cart_images USING (customerid)
    GROUP BY customerid
),
moved_spend AS (
    SELECT
        customerid,
        count(seq) AS deliveries,
        (any_value(total_paid) + coalesce(sum(order_price), 0))::BIGINT AS total_paid
    FROM accounts LEFT JOIN deliveries USING (customerid) LEFT JOIN line_totals USING (orderid)
    GROUP BY customerid
),
replayed_accounts AS (
    WITH credits AS (
        SELECT
            customerid,
            coalesce(order_price, 0) + (
                SELECT coalesce(sum(amount), 0)
                FROM valued_images v
                WHERE v.orderid = d.orderid AND v.seq < d.seq
            ) AS credit
        FROM deliveries d LEFT JOIN line_totals USING (orderid)
    )
    SELECT
        customerid,
        (any_value(total_paid) + coalesce(sum(credit), 0))::BIGINT AS total_paid,
        any_value(moved_carts.cart_count) AS cart_count
    FROM accounts JOIN moved_carts USING (customerid) LEFT JOIN credits USING (customerid)
    GROUP BY customerid
)
