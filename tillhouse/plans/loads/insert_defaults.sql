SELECT row_id, column_name, table_name, sent AS final_text, omitted AS defaulted
FROM insert_values
WHERE fallback IS NOT NULL
