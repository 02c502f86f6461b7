WITH verdicts AS (
    SELECT
        i.*,
        cell['quantity']::BIGINT AS units,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN held.quantity IS NOT NULL THEN 'duplicate'
            WHEN orphaned THEN 'foreign_key'
            WHEN row_id > min(row_id) OVER (PARTITION BY fault, orderid, productid) THEN 'duplicate'
            ELSE 'loaded'
        END AS outcome
    FROM linked_inserts i LEFT JOIN shop_orderlines held USING (orderid, productid)
    WHERE table_name = 'orderlines'
),
loaded AS (
    SELECT
        row_id,
        (stock - sum(units) OVER (PARTITION BY productid ORDER BY row_id))::BIGINT AS stock_after,
        (order_price + sum(units * product_price) OVER (PARTITION BY orderid ORDER BY row_id))
            ::BIGINT AS order_price_after
    FROM verdicts JOIN stocked USING (productid) JOIN totalled USING (orderid)
    WHERE outcome = 'loaded'
)
FROM (SELECT row_id, outcome FROM verdicts) LEFT JOIN loaded USING (row_id)
