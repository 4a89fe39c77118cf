-- uses: turnover_days
SELECT * EXCLUDE (currency_rk) FROM turnover_days
