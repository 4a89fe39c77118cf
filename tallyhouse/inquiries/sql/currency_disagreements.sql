SELECT min(side) AS side, account_rk, currency_rk
FROM (
    SELECT 'ft_balance_f' AS side, account_rk, currency_rk FROM ft_balance_f
    UNION SELECT 'md_account_d', account_rk, currency_rk FROM md_account_d
)
GROUP BY account_rk, currency_rk HAVING count(*) = 1
