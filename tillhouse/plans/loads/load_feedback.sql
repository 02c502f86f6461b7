WITH verdicts AS (
    SELECT
        i.*,
        purchased_date,
        CASE
            WHEN fault = 'type' THEN fault
            WHEN purchased_date IS NULL THEN 'unverified'
            WHEN fault IS NOT NULL THEN fault
            WHEN held.rate IS NOT NULL THEN 'duplicate'
            WHEN orphaned THEN 'foreign_key'
            WHEN row_id > min(row_id) OVER (PARTITION BY fault, customerid, productid)
                THEN 'duplicate'
            ELSE 'loaded'
        END AS outcome
    FROM linked_inserts i
    LEFT JOIN shop_feedback held USING (customerid, productid)
    LEFT JOIN first_purchases USING (customerid, productid)
    WHERE table_name = 'feedback'
),
loaded AS (
    SELECT
        row_id,
        cell['rate']::SMALLINT AS rate,
        cell['feedback_date']::DATE AS feedback_date,
        purchased_date
    FROM verdicts
    WHERE outcome = 'loaded'
)
FROM (SELECT row_id, outcome FROM verdicts) LEFT JOIN loaded USING (row_id)
