WITH all_rows AS (
    SELECT 'categories' AS table_name, to_json(t) AS cells FROM shop_categories t
    UNION ALL
    SELECT 'products', to_json(t) FROM shop_products t
    UNION ALL
    SELECT 'customers', to_json(t) FROM shop_customers t
    UNION ALL
    SELECT 'orders', to_json(t) FROM shop_orders t
    UNION ALL
    SELECT 'orderlines', to_json(t) FROM shop_orderlines t
    UNION ALL
    SELECT 'cartlines', to_json(t) FROM shop_cartlines t
    UNION ALL
    SELECT 'feedback', to_json(t) FROM shop_feedback t
)
SELECT
    table_name,
    cell.key AS column_name,
    count(*) AS row_count,
    count(*) FILTER (cell.type = 'NULL') AS null_count,
    (max(length(cell.value ->> '$')) FILTER (
        cell.type = 'VARCHAR' AND cell.key NOT IN ('dob', 'order_date', 'feedback_date')
    ))::INTEGER AS max_length
FROM all_rows, json_each(cells) cell
GROUP BY ALL
