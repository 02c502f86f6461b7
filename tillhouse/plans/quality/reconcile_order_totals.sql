WITH final_prices AS (
    SELECT productid, arg_max(product_price, since) AS product_price FROM prices GROUP BY ALL
),
terms AS (
    SELECT orderid, order_price AS running, 0 AS worth FROM line_totals
    UNION ALL
    SELECT orderid, amount, 0 FROM valued_images
    UNION ALL
    SELECT orderid, 0, quantity * product_price FROM final_lines JOIN final_prices USING (productid)
)
SELECT
    orderid,
    sum(running)::BIGINT AS running_price,
    sum(worth)::BIGINT AS recomputed_price,
    running_price - recomputed_price AS drift
FROM terms
GROUP BY orderid
HAVING drift <> 0
