WITH edits AS (
    SELECT customerid, productid, rate, left(comments, 200) AS comments, media1, media2
    FROM review_submissions s
    WHERE op = 'UPDATE'
        AND rate BETWEEN 1 AND 5
        AND length(rtrim(coalesce(s.comments, ''), ' ')) <= 200
        AND coalesce(media1, 'image') IN ('image', 'video')
        AND coalesce(media2, 'image') IN ('image', 'video')
    QUALIFY row_number() OVER (PARTITION BY customerid, productid ORDER BY submission_id DESC) = 1
),
paired AS (
    SELECT f, e, purchased_date, e.rate IS NOT NULL AND purchased_date IS NOT NULL AS edited
    FROM shop_feedback f
    LEFT JOIN first_purchases USING (customerid, productid)
    LEFT JOIN edits e USING (customerid, productid)
)
SELECT
    f.customerid, f.productid,
    if(edited, e.rate, f.rate) AS rate,
    if(edited, e.comments, f.comments) AS comments,
    if(edited, e.media1, f.media1) AS media1,
    if(edited, e.media2, f.media2) AS media2,
    f.feedback_date, purchased_date, edited
FROM paired
