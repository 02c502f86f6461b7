SELECT parent_table AS table_name, parent_id, child_table, count(*) AS child_rows
FROM links JOIN parents USING (parent_table, parent_id)
GROUP BY ALL
