FROM final_orders
