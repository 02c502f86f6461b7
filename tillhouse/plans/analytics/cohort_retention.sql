WITH members AS (
    SELECT customerid, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM shop_orders JOIN shop_customers USING (customerid)
    GROUP BY ALL
),
months AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
        count(DISTINCT customerid) AS active_customers,
        sum(if(order_status = 'delivered', order_price, 0))::BIGINT AS revenue
    FROM totalled JOIN members USING (customerid)
    GROUP BY ALL
)
SELECT
    cohort_month,
    months_since,
    cohort_size,
    active_customers,
    active_customers / cohort_size AS retention,
    revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::BIGINT AS revenue_to_date
FROM months
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL) USING (cohort_month)
