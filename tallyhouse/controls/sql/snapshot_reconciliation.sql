-- uses: legs, latest_accounts
WITH
pairs AS (
    SELECT *, lag(on_date) OVER w AS previous_date, lag(balance_out) OVER w AS previous_balance,
           lag(currency_rk) OVER w IS NOT DISTINCT FROM currency_rk AS same_currency
    FROM ft_balance_f WINDOW w AS (PARTITION BY account_rk ORDER BY on_date) QUALIFY previous_date IS NOT NULL
),
moved AS (
    SELECT p.*, coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debits,
           coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credits
    FROM pairs p LEFT JOIN legs l ON l.account_rk = p.account_rk AND oper_date > previous_date AND oper_date <= on_date
    GROUP BY ALL
)
SELECT account_rk, on_date, previous_date, debits, credits,
       CASE WHEN same_currency AND char_type = chr(1040) THEN previous_balance + debits - credits
            WHEN same_currency AND char_type = chr(1055) THEN previous_balance - debits + credits END AS expected,
       balance_out AS reported, balance_out - expected AS difference,
       CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'matched' ELSE 'mismatched' END AS outcome
FROM moved LEFT JOIN latest_accounts USING (account_rk)
