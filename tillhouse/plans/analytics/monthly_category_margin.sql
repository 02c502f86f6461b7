SELECT
    date_trunc('month', order_date)::DATE AS order_month, categoryid, category_name,
    count(DISTINCT orderid) AS orders_delivered,
    sum(quantity)::BIGINT AS units,
    sum(quantity * product_price)::BIGINT AS revenue,
    (sum(quantity * original_price) - sum(quantity * product_price))::BIGINT AS discount_given,
    (sum(quantity * product_price) - sum(quantity * import_price))::BIGINT AS margin,
    coalesce(sum(quantity) FILTER (product_price < import_price), 0)::BIGINT AS units_below_cost
FROM shop_orderlines
JOIN shop_orders USING (orderid)
JOIN priced USING (productid)
LEFT JOIN shop_categories USING (categoryid)
WHERE order_status = 'delivered'
GROUP BY ALL
