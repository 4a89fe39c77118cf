-- All amounts of each group in order, among which the estimated quantiles must lie.
-- uses: latest_accounts
SELECT ledger_account, currency_code, list(debet_amount ORDER BY debet_amount) AS amounts
FROM ft_posting_f LEFT JOIN latest_accounts ON account_rk = debet_account_rk
WHERE debet_amount IS NOT NULL
GROUP BY ALL
