WITH asked AS (
    SELECT
        function_name,
        if(function_name = 'detail_order', arg_orderid::VARCHAR, arg_text) AS argument,
        count(DISTINCT call_id) AS calls
    FROM shop_calls
    WHERE function_name IN ('search', 'purchase_history', 'detail_order', 'bestseller')
    GROUP BY ALL
),
answers AS (
    SELECT function_name, argument, product_price AS amount
    FROM asked JOIN priced ON product_name ILIKE ('%' || argument || '%') ESCAPE '\'
    WHERE function_name = 'search'
    UNION ALL
    SELECT 'purchase_history', username, order_price
    FROM totalled JOIN shop_customers USING (customerid)
    UNION ALL
    SELECT 'detail_order', orderid::VARCHAR, quantity * product_price
    FROM shop_orderlines JOIN priced USING (productid)
    UNION ALL
    SELECT 'bestseller', category_name, total_sale FROM catalogue
)
SELECT
    function_name, argument, calls,
    count(amount) AS result_rows,
    coalesce(sum(amount), 0)::BIGINT AS result_total
FROM asked LEFT JOIN answers USING (function_name, argument)
WHERE argument IS NOT NULL
GROUP BY ALL
