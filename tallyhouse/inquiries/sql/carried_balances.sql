-- uses: balance_states
SELECT on_date, account_rk, balance_out FROM balance_states WHERE with_late
