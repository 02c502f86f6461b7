SELECT
    productid,
    total_sale AS running_total_sale,
    coalesce(sum(quantity), 0)::BIGINT AS recomputed_total_sale,
    running_total_sale - recomputed_total_sale AS drift
FROM moved_stock LEFT JOIN final_lines USING (productid)
GROUP BY productid, total_sale
HAVING drift <> 0
