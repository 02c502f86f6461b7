SELECT
    r.seq, r.productid, old_price, product_price AS new_price,
    coalesce(sum(quantity) FILTER (l.ts < r.ts), 0)::BIGINT AS units_before,
    coalesce(sum(quantity) FILTER (l.ts >= r.ts), 0)::BIGINT AS units_after
FROM repricings r
LEFT JOIN (FROM line_images WHERE op = 'INSERT') l
    ON l.productid = r.productid
    AND l.ts >= r.ts - INTERVAL 72 HOUR
    AND l.ts < r.ts + INTERVAL 72 HOUR
GROUP BY ALL
