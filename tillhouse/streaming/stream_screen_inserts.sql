SELECT
    row_id, i.table_name,
    if(s.table_name IS NULL, 'unknown_table', coalesce(fault, 'passed')) AS outcome
FROM inserts i LEFT JOIN screened_inserts s USING (row_id)
