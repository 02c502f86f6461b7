FROM moved_stock
