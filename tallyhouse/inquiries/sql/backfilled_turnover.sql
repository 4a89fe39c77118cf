-- uses: turnover_days
SELECT * EXCLUDE (currency_rk) FROM turnover_days WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-28'
