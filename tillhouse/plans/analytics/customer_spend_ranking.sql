SELECT
    customerid, total_paid,
    rank() OVER (ORDER BY total_paid DESC) AS spend_rank,
    sum(total_paid) OVER (ORDER BY total_paid DESC) / nullif(sum(total_paid) OVER (), 0)
        AS cumulative_share
FROM accounts
