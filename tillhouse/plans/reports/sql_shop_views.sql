SELECT
    a.*,
    (
        SELECT coalesce(sum(order_price), 0)::BIGINT FROM totalled o
        WHERE o.customerid = a.customerid AND order_status IS DISTINCT FROM 'delivered'
    ) AS open_value,
    (
        SELECT coalesce(sum(order_count), 0)::BIGINT FROM totalled o
        WHERE o.customerid = a.customerid AND order_status IS DISTINCT FROM 'delivered'
    ) AS open_lines,
    (
        SELECT coalesce(sum(quantity * product_price), 0)::BIGINT
        FROM shop_cartlines l JOIN stocked USING (productid)
        WHERE l.customerid = a.customerid AND stock > 0
    ) AS cart_value,
    (
        SELECT count(DISTINCT category_name)
        FROM shop_orders o JOIN shop_orderlines USING (orderid) JOIN catalogue USING (productid)
        WHERE o.customerid = a.customerid
    ) AS categories_ordered,
    (
        SELECT max(purchased_date)
        FROM shop_feedback f JOIN first_purchases USING (customerid, productid)
        WHERE f.customerid = a.customerid
    ) AS last_reviewed_purchase
FROM accounts a
