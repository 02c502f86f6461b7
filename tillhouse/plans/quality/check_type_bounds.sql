SELECT
    row_id, column_name, table_name,
    CASE kind WHEN 'text' THEN 'too_long' WHEN 'date' THEN 'bad_date' ELSE 'bad_number' END
        AS problem
FROM insert_values
WHERE sent IS NOT NULL AND fitted IS NULL
