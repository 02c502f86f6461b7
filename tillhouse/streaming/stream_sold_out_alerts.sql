WITH steps AS (
    SELECT seq, productid, stock, sum(units) AS taken
    FROM line_images JOIN stocked USING (productid)
    GROUP BY ALL
)
SELECT
    seq, productid,
    (stock + taken - sum(taken) OVER so_far)::BIGINT AS stock_before,
    (stock - sum(taken) OVER so_far)::BIGINT AS stock_after
FROM steps
WINDOW so_far AS (PARTITION BY productid ORDER BY seq)
QUALIFY stock_before > 0 AND stock_after <= 0
