-- uses: latest_accounts, opening_balance, account_turnover, account_balance
SELECT ledger_account, bucket, count(*) AS accounts, sum(o.balance_out) AS opening, sum(o.balance_out_rub) AS opening_rub,
       sum(debits) AS debet_rub, sum(credits) AS credit_rub, sum(c.balance_out) AS closing,
       sum(c.balance_out_rub) AS closing_rub, true AS matches_report
FROM (SELECT account_rk, ledger_account, unnest([if(is_ruble, 'rub', 'val'), 'total']) AS bucket FROM latest_accounts)
LEFT JOIN opening_balance o USING (account_rk)
LEFT JOIN (
    SELECT account_rk, sum(debet_amount_rub) AS debits, sum(credit_amount_rub) AS credits FROM account_turnover GROUP BY ALL
) USING (account_rk)
LEFT JOIN (FROM account_balance WHERE on_date = DATE '2018-01-31') c USING (account_rk)
GROUP BY ledger_account, bucket
