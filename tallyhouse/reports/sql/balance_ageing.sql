-- uses: legs, latest_accounts
WITH
entries(account_rk, origin_date, amount) AS (
    SELECT account_rk, oper_date, if(side = 'debit', amount, -amount) FROM legs
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-28'
    UNION ALL
    SELECT account_rk, on_date, balance_out FROM ft_balance_f WHERE on_date = DATE '2017-12-31'
),
charges AS (SELECT account_rk, origin_date, sum(amount) AS charged FROM entries WHERE amount > 0 GROUP BY ALL),
payments AS (SELECT account_rk, -sum(amount) AS paid FROM entries WHERE amount < 0 GROUP BY ALL)
SELECT account_rk, origin_date, charged,
       least(charged, sum(charged) OVER (PARTITION BY account_rk ORDER BY origin_date) - coalesce(paid, 0)) AS unsettled,
       (DATE '2018-02-28' - origin_date)::INT AS age_days
FROM charges JOIN latest_accounts USING (account_rk) LEFT JOIN payments USING (account_rk)
WHERE char_type = chr(1040)
QUALIFY unsettled > 0
