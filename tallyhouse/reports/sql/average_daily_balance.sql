-- The mean is rounded in whole units of the eighth place, as DuckDB divides decimals in floating point.
-- uses: account_balance
SELECT account_rk, valid_days,
       ((sign(units) * ((2 * abs(units) + valid_days) // (2 * valid_days)))::DECIMAL(29, 0) * 0.00000001)::DECIMAL(23, 8)
           AS average_rub,
       lowest_rub, lowest_date, highest_rub, highest_date
FROM (
    SELECT account_rk, count(*)::INT AS valid_days, (sum(balance_out_rub) * 100000000)::HUGEINT AS units,
           min(balance_out_rub) AS lowest_rub, first(on_date ORDER BY balance_out_rub, on_date) AS lowest_date,
           max(balance_out_rub) AS highest_rub, first(on_date ORDER BY balance_out_rub DESC, on_date) AS highest_date
    FROM account_balance GROUP BY account_rk
)
