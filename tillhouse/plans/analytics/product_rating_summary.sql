SELECT
    productid,
    count(rate) AS reviews,
    avg(rate) AS mean_rate,
    count(*) FILTER (rate <= 2) AS poor_reviews,
    count(*) FILTER (media1 IS NOT NULL OR media2 IS NOT NULL) AS with_media,
    count(purchased_date) AS verified,
    count(*) FILTER (feedback_date < purchased_date) AS before_purchase
FROM shop_products
LEFT JOIN shop_feedback USING (productid)
LEFT JOIN first_purchases USING (customerid, productid)
GROUP BY productid
