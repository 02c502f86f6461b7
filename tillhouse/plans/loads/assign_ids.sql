SELECT
    row_id, table_name,
    (SELECT coalesce(max(parent_id), 0) FROM parents WHERE parent_table = table_name)
        + row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS new_id
FROM inserts
WHERE table_name IN ('categories', 'products', 'customers', 'orders')
