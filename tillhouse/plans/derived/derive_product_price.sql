SELECT productid, original_price, discount, product_price FROM priced
