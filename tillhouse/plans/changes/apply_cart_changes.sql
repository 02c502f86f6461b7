FROM moved_carts
