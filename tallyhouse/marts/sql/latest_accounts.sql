-- Each account's last-starting version.
SELECT *, left(account_number, 5) AS ledger_account, currency_code IN ('810', '643') AS is_ruble
FROM md_account_d
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
