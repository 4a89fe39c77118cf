-- uses: account_statement
SELECT account_rk, arg_max(running_balance, line_no) AS balance, max(line_no) AS legs, max(oper_date) AS last_oper_date,
       min(running_balance) AS lowest_close, first(oper_date ORDER BY running_balance, oper_date) AS lowest_date
FROM (FROM account_statement QUALIFY line_no = max(line_no) OVER (PARTITION BY account_rk, oper_date))
GROUP BY account_rk
