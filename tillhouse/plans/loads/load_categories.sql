WITH verdicts AS (
    SELECT *, coalesce(fault, 'loaded') AS outcome
    FROM screened_inserts
    WHERE table_name = 'categories'
),
loaded AS (
    SELECT
        row_id,
        (SELECT coalesce(max(categoryid), 0) FROM shop_categories)
            + row_number() OVER (ORDER BY row_id) AS categoryid,
        cell['category_name'] AS category_name
    FROM verdicts
    WHERE outcome = 'loaded'
)
FROM (SELECT row_id, outcome FROM verdicts) LEFT JOIN loaded USING (row_id)
