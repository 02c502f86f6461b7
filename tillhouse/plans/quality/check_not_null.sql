SELECT row_id, column_name, table_name FROM insert_values WHERE required AND sent IS NULL
