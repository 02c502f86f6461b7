WITH verdicts AS (
    SELECT
        i.*,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN held.quantity IS NOT NULL THEN 'duplicate'
            WHEN orphaned THEN 'foreign_key'
            WHEN row_id > min(row_id) OVER (PARTITION BY fault, customerid, productid)
                THEN 'duplicate'
            ELSE 'loaded'
        END AS outcome
    FROM linked_inserts i LEFT JOIN shop_cartlines held USING (customerid, productid)
    WHERE table_name = 'cartlines'
),
loaded AS (
    SELECT
        row_id,
        cart_count + row_number() OVER (PARTITION BY customerid ORDER BY row_id) AS cart_count_after
    FROM verdicts JOIN accounts USING (customerid)
    WHERE outcome = 'loaded'
)
FROM (SELECT row_id, outcome FROM verdicts) LEFT JOIN loaded USING (row_id)
