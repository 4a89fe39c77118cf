-- The trial balance for three periods, counting each account once or, with every_version, once per version and chart row.
-- uses: balance_days, turnover_days, latest_accounts, latest_chart
WITH
periods(from_date, to_date) AS (
    VALUES (DATE '2018-01-01', DATE '2018-01-31'), (DATE '2018-01-01', DATE '2018-02-14'),
           (DATE '2018-02-01', DATE '2018-02-28')
),
facts AS (
    SELECT p.*, account_rk, if(on_date = to_date, 'out', 'in') AS measure, balance_out_rub AS amount
    FROM periods p JOIN balance_days ON on_date IN (from_date - 1, to_date)
    UNION ALL
    SELECT p.*, account_rk, unnest(['deb', 'cre']), unnest([debet_amount_rub, credit_amount_rub])
    FROM periods p JOIN turnover_days ON on_date BETWEEN from_date AND to_date
),
counted AS (
    SELECT false AS every_version, account_rk, chapter, ledger_account, char_type, currency_code
    FROM latest_accounts LEFT JOIN latest_chart USING (ledger_account)
    UNION ALL
    SELECT true, account_rk, chapter, left(account_number, 5), char_type, currency_code
    FROM md_account_d LEFT JOIN md_ledger_account_s ON left(account_number, 5) = ledger_account::VARCHAR
),
cells AS (
    SELECT every_version, from_date, to_date, chapter, ledger_account, c.char_type AS characteristic, amount,
           measure || unnest(['_total', if(coalesce(v.currency_code, c.currency_code) IN ('810', '643'), '_rub', '_val')]) AS cell
    FROM (FROM counted, periods) c
    LEFT JOIN facts USING (from_date, to_date, account_rk)
    LEFT JOIN md_account_d v ON v.account_rk = if(every_version AND measure IN ('deb', 'cre'), c.account_rk, NULL)
),
lines AS (
    SELECT every_version, from_date, to_date, chapter, ledger_account, characteristic,
           coalesce(COLUMNS('_(rub|val|total)$'), 0)::DECIMAL(23, 8)
    FROM cells PIVOT (sum(amount) FOR cell IN (
        'in_rub', 'in_val', 'in_total', 'deb_rub', 'deb_val', 'deb_total',
        'cre_rub', 'cre_val', 'cre_total', 'out_rub', 'out_val', 'out_total'
    ))
)
SELECT every_version, from_date, to_date, chapter, ledger_account, characteristic,
       in_rub AS balance_in_rub, (in_rub * 0.001)::DECIMAL(23, 8) AS r_balance_in_rub,
       in_val AS balance_in_val, (in_val * 0.001)::DECIMAL(23, 8) AS r_balance_in_val,
       in_total AS balance_in_total, (in_total * 0.001)::DECIMAL(23, 8) AS r_balance_in_total,
       deb_rub AS turn_deb_rub, (deb_rub * 0.001)::DECIMAL(23, 8) AS r_turn_deb_rub,
       deb_val AS turn_deb_val, (deb_val * 0.001)::DECIMAL(23, 8) AS r_turn_deb_val,
       deb_total AS turn_deb_total, (deb_total * 0.001)::DECIMAL(23, 8) AS r_turn_deb_total,
       cre_rub AS turn_cre_rub, (cre_rub * 0.001)::DECIMAL(23, 8) AS r_turn_cre_rub,
       cre_val AS turn_cre_val, (cre_val * 0.001)::DECIMAL(23, 8) AS r_turn_cre_val,
       cre_total AS turn_cre_total, (cre_total * 0.001)::DECIMAL(23, 8) AS r_turn_cre_total,
       out_rub AS balance_out_rub, (out_rub * 0.001)::DECIMAL(23, 8) AS r_balance_out_rub,
       out_val AS balance_out_val, (out_val * 0.001)::DECIMAL(23, 8) AS r_balance_out_val,
       out_total AS balance_out_total, (out_total * 0.001)::DECIMAL(23, 8) AS r_balance_out_total
FROM lines
