WITH logged AS (
    SELECT
        if(op = 'DELETE', old_orderid, new_orderid) AS orderid,
        seq,
        ts::DATE AS since,
        if(op = 'DELETE', NULL, new_row.order_status) AS order_status,
        new_row.order_date AS order_date
    FROM changes
    WHERE table_name = 'orders'
),
days AS (SELECT DISTINCT since AS report_date FROM logged),
nightly AS (
    SELECT *
    FROM days
    JOIN (FROM logged UNION ALL BY NAME SELECT orderid, order_status, order_date FROM shop_orders)
        ON since IS NULL OR since <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, orderid ORDER BY seq DESC NULLS LAST) = 1
)
SELECT
    report_date,
    order_status,
    count(orderid) AS open_orders,
    min(order_date) AS oldest_order_date,
    avg(report_date - order_date) AS mean_age_days
FROM (SELECT *, unnest(['new order', 'order placed', 'in transit']) AS order_status FROM days)
LEFT JOIN nightly USING (report_date, order_status)
GROUP BY ALL
