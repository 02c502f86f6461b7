WITH verdicts AS (
    SELECT *, coalesce(fault, if(orphaned, 'foreign_key', 'loaded')) AS outcome
    FROM linked_inserts
    WHERE table_name = 'products'
),
loaded AS (
    SELECT
        row_id,
        (SELECT coalesce(max(productid), 0) FROM shop_products)
            + row_number() OVER (ORDER BY row_id) AS productid,
        cell['display_size']::DECIMAL(4, 2) AS display_size,
        cell['stock']::BIGINT AS stock,
        (cell['original_price']::BIGINT // 100) * (100 - cell['discount']::INTEGER) AS product_price
    FROM verdicts
    WHERE outcome = 'loaded'
)
FROM (SELECT row_id, outcome FROM verdicts) LEFT JOIN loaded USING (row_id)
