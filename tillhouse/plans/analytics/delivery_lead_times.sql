WITH starts AS (
    FROM order_images WHERE op = 'INSERT' QUALIFY seq = min(seq) OVER (PARTITION BY orderid)
),
leads AS (
    SELECT order_date, payment_method, (epoch_us(d.ts) - epoch_us(s.ts)) / 3600e6 AS hours
    FROM starts s ASOF LEFT JOIN deliveries d ON s.orderid = d.orderid AND s.seq < d.seq
)
SELECT
    order_date, payment_method,
    count(*) AS orders_started,
    count(hours) AS orders_delivered,
    median(hours) AS median_hours,
    max(hours) AS max_hours
FROM leads
GROUP BY ALL
