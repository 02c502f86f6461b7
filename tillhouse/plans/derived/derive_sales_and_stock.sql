SELECT productid, total_sale, stock FROM stocked
