SELECT row_id, unnest(broken_checks) AS rule, table_name FROM screened_inserts
