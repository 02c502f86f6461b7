SELECT
    productid,
    (row_number() OVER history - 1)::INTEGER AS price_version,
    seq,
    lead(seq) OVER history AS next_seq,
    discount, original_price, product_price
FROM prices
WINDOW history AS (PARTITION BY productid ORDER BY since)
