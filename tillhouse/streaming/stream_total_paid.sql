SELECT customerid, total_paid FROM moved_spend
