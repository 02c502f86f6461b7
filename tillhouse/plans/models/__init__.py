"""Jobs that train models on the shop's history and use them for scoring or forecasting."""
