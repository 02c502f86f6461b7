FROM replayed_accounts
