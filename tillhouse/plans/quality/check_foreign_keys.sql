SELECT child_table AS table_name, column_name AS rule, row_key, parent_id AS missing_id
FROM links ANTI JOIN parents USING (parent_table, parent_id)
WHERE parent_id IS NOT NULL
