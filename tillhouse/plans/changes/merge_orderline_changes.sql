FROM final_lines
