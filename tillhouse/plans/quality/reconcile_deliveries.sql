WITH credited AS (
    SELECT orderid, count(*) AS times
    FROM (
        SELECT orderid FROM shop_orders WHERE order_status = 'delivered'
        UNION ALL
        SELECT orderid FROM deliveries
    )
    GROUP BY ALL
)
SELECT
    orderid,
    order_status AS final_status,
    coalesce(times, 0) AS credits,
    if(order_status = 'delivered', 1, 0)::BIGINT AS credits_due
FROM final_orders FULL JOIN credited USING (orderid)
WHERE credits <> credits_due
