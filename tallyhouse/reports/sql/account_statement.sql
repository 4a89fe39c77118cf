-- uses: legs, latest_accounts
SELECT account_rk, row_number() OVER w AS line_no, oper_date, received_at, side, other_account_rk, amount,
       coalesce(balance_out, 0)
           + coalesce(sum(if((side = 'debit') = (char_type = chr(1040)), amount, -amount)) OVER w, 0) AS running_balance
FROM legs
JOIN latest_accounts USING (account_rk)
LEFT JOIN (FROM ft_balance_f WHERE on_date = DATE '2017-12-31') USING (account_rk)
WHERE oper_date >= DATE '2018-01-01' AND char_type IN (chr(1040), chr(1055))
WINDOW w AS (
    PARTITION BY account_rk ORDER BY oper_date, received_at NULLS LAST, side, other_account_rk, amount NULLS LAST
    ROWS UNBOUNDED PRECEDING
)
