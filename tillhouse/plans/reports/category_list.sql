SELECT category_name FROM shop_categories
