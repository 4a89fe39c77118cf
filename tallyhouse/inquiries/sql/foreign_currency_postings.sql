WITH chosen AS (SELECT DISTINCT account_rk FROM md_account_d WHERE currency_code NOT IN ('810', '643'))
SELECT p.*, CASE WHEN c.account_rk IS NULL THEN 'debit' WHEN d.account_rk IS NULL THEN 'credit' ELSE 'both' END AS matched_leg
FROM ft_posting_f p LEFT JOIN chosen c ON c.account_rk = credit_account_rk LEFT JOIN chosen d ON d.account_rk = debet_account_rk
WHERE coalesce(c.account_rk, d.account_rk) IS NOT NULL
