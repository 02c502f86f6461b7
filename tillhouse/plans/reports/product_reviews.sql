SELECT
    customerid, productid,
    format('{} {}', first_name, last_name) AS fullname,
    format('{}*', rate) AS rate,
    comments, feedback_date, media1, media2, purchased_date
FROM shop_feedback
JOIN shop_customers USING (customerid)
LEFT JOIN first_purchases USING (customerid, productid)
WHERE productid IN (SELECT productid FROM shop_products WHERE product_name = 'Tarnuvi Pleat X4 5G')
