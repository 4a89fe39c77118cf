-- uses: turnover_days, latest_accounts
SELECT month_start, ledger_account, row_number() OVER ranked::INT AS place, account_rk, turnover_rub,
       turnover_rub::DOUBLE / sum(turnover_rub) OVER whole::DOUBLE AS share,
       sum(turnover_rub) OVER ranked::DOUBLE / sum(turnover_rub) OVER whole::DOUBLE AS cumulative_share
FROM (
    SELECT date_trunc('month', on_date)::DATE AS month_start, ledger_account, account_rk,
           sum(debet_amount_rub + credit_amount_rub) AS turnover_rub
    FROM turnover_days JOIN latest_accounts USING (account_rk) GROUP BY ALL
)
WHERE turnover_rub > 0
WINDOW whole AS (PARTITION BY month_start, ledger_account),
       ranked AS (PARTITION BY month_start, ledger_account ORDER BY turnover_rub DESC, account_rk)
QUALIFY place <= 10
