SELECT
    productid, stock,
    count(*) AS carts,
    sum(quantity)::BIGINT AS cart_units,
    cart_units - greatest(stock, 0) AS short_units,
    short_units * product_price AS short_value
FROM shop_cartlines JOIN stocked USING (productid)
WHERE stock IS NOT NULL
GROUP BY productid, stock, product_price
HAVING short_units > 0
