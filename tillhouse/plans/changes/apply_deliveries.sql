FROM moved_spend
