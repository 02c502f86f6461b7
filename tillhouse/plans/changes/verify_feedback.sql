SELECT DISTINCT
    submission_id, customerid, productid, purchased_date IS NOT NULL AS accepted, purchased_date
FROM review_submissions LEFT JOIN first_purchases USING (customerid, productid)
WHERE op = 'INSERT'
