-- uses: turnover_days, latest_accounts
SELECT on_date, sum(if(is_ruble, debet_amount_rub, 0)) AS turn_deb_rub, sum(if(is_ruble, 0, debet_amount_rub)) AS turn_deb_val,
       sum(debet_amount_rub) AS turn_deb_total
FROM turnover_days JOIN latest_accounts USING (account_rk) GROUP BY on_date
