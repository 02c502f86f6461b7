SELECT customerid, cart_count FROM accounts
