-- Balances computed one day after the other, with and without the postings received after January.
-- uses: legs, account_days, rate_days, opening_balance
WITH RECURSIVE
states(with_late) AS (VALUES (true), (false)),
moves AS (
    SELECT with_late, oper_date AS on_date, account_rk, sum(if(side = 'debit', amount, -amount)) AS net_debit
    FROM states JOIN legs ON with_late OR coalesce(received_at < TIMESTAMPTZ '2018-02-01 00:00:00+00', true)
    WHERE account_rk IN (SELECT account_rk FROM ft_balance_f)
    GROUP BY ALL
),
carried(with_late, on_date, account_rk, balance_out, currency_rk) AS (
    SELECT with_late, DATE '2017-12-31', account_rk, balance_out, NULL::BIGINT
    FROM states, (SELECT DISTINCT account_rk FROM md_account_d) LEFT JOIN opening_balance USING (account_rk)
    UNION ALL
    SELECT c.with_late, c.on_date + 1, c.account_rk,
           CASE v.char_type
               WHEN chr(1040) THEN coalesce(c.balance_out, 0) + coalesce(m.net_debit, 0)
               WHEN chr(1055) THEN coalesce(c.balance_out, 0) - coalesce(m.net_debit, 0)
               ELSE 0
           END::DECIMAL(23, 8),
           v.currency_rk
    FROM carried c
    LEFT JOIN account_days v ON v.account_rk = c.account_rk AND v.on_date = c.on_date + 1
    LEFT JOIN moves m ON m.with_late = c.with_late AND m.account_rk = c.account_rk AND m.on_date = c.on_date + 1
    WHERE c.on_date < DATE '2018-02-28'
)
SELECT with_late, on_date, account_rk, balance_out, (balance_out * coalesce(rate, 1.0))::DECIMAL(23, 8) AS balance_out_rub
FROM carried LEFT JOIN rate_days USING (on_date, currency_rk)
WHERE currency_rk IS NOT NULL
