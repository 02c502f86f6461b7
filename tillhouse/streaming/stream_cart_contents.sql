FROM final_carts
