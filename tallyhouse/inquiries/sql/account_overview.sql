-- uses: legs, latest_accounts, opening_balance
SELECT account_rk, char_type, balance_out AS opening, sum(coalesce(amount, 0)) FILTER (side = 'credit') AS credit_amount,
       sum(coalesce(amount, 0)) FILTER (side = 'debit') AS debet_amount
FROM latest_accounts
LEFT JOIN opening_balance USING (account_rk)
LEFT JOIN (FROM legs WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31') USING (account_rk)
GROUP BY ALL
