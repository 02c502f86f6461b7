SELECT DISTINCT
    submission_id, customerid, productid, rate, comments, media1, media2,
    ts::DATE AS feedback_date, purchased_date
FROM review_submissions JOIN first_purchases USING (customerid, productid)
WHERE op = 'INSERT'
