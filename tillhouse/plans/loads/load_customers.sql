WITH verdicts AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN cell['username'] IN (SELECT username FROM shop_customers) THEN 'duplicate'
            WHEN row_id > min(row_id) OVER (PARTITION BY fault, cell['username']) THEN 'duplicate'
            ELSE 'loaded'
        END AS outcome
    FROM screened_inserts
    WHERE table_name = 'customers'
),
loaded AS (
    SELECT
        row_id,
        (SELECT coalesce(max(customerid), 0) FROM shop_customers)
            + row_number() OVER (ORDER BY row_id) AS customerid,
        cell['username'] AS username,
        cell['dob']::DATE AS dob
    FROM verdicts
    WHERE outcome = 'loaded'
)
FROM (SELECT row_id, outcome FROM verdicts) LEFT JOIN loaded USING (row_id)
