SELECT customerid, total_paid FROM accounts
