SELECT table_name, slice_id, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'orders' AS table_name, strftime(order_date, '%Y%m')::BIGINT AS slice_id, orderid AS id
    FROM shop_orders
    UNION ALL
    SELECT 'products', product_price // 1000000, productid FROM priced
)
GROUP BY ALL
