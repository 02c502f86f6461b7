WITH sale AS (
    SELECT productid, product_price, (original_price // 100) * 75 AS new_price
    FROM priced WHERE manufacturer = 'Qessal'
),
line_edits (statement_no, orderid, productid, units, amount, lines) AS (
    SELECT 1, orderid, productid, -quantity::BIGINT, -quantity::BIGINT * product_price, -1
    FROM shop_orderlines JOIN shop_orders USING (orderid) JOIN priced USING (productid)
    WHERE order_status = 'new order' AND order_date < DATE '2023-06-01'
    UNION ALL
    SELECT 3, orderid, productid, 5 - quantity::BIGINT, (5 - quantity::BIGINT) * new_price, 0
    FROM shop_orderlines JOIN shop_orders USING (orderid) JOIN sale USING (productid)
    WHERE order_status = 'in transit'
),
terms (statement_no, column_name, entity_id, opening, term) AS (
    SELECT
        statement_no, unnest(['total_sale', 'stock']), productid,
        unnest([total_sale, stock]), unnest([units, -units])
    FROM line_edits JOIN stocked USING (productid)
    UNION ALL
    SELECT
        statement_no, unnest(['order_price', 'order_count']), orderid,
        unnest([order_price, order_count]), unnest([amount, lines])
    FROM line_edits JOIN totalled USING (orderid)
    UNION ALL
    SELECT 2, 'product_price', productid, product_price, new_price - product_price FROM sale
    UNION ALL
    SELECT
        4, 'total_paid', customerid, total_paid,
        order_price
        + (SELECT coalesce(sum(amount), 0) FROM line_edits e WHERE e.orderid = o.orderid)
    FROM totalled o JOIN accounts USING (customerid)
    WHERE order_status = 'in transit'
),
moves AS (
    SELECT statement_no, column_name, entity_id, opening, sum(term) AS move FROM terms GROUP BY ALL
)
SELECT
    statement_no,
    column_name,
    entity_id,
    (opening + sum(move) OVER so_far - move)::BIGINT AS old_value,
    (opening + sum(move) OVER so_far)::BIGINT AS new_value
FROM moves
WHERE move <> 0 AND opening IS NOT NULL
WINDOW so_far AS (PARTITION BY column_name, entity_id ORDER BY statement_no)
