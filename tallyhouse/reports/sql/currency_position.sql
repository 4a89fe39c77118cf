-- uses: account_balance, account_days
SELECT on_date, currency_code,
       (
           SELECT min(d.currency_name) FROM dict_currency d
           WHERE currency_cd = currency_code AND on_date BETWEEN effective_from_date AND coalesce(effective_to_date, on_date)
       ) AS currency_name,
       * EXCLUDE (on_date, currency_code)
FROM (
    SELECT on_date, currency_code, count(*) AS accounts,
           sum(if(char_type = chr(1040), balance_out, 0)) AS assets,
           sum(if(char_type = chr(1055), balance_out, 0)) AS liabilities,
           sum(if(char_type = chr(1040), balance_out, -balance_out)) AS net,
           sum(if(char_type = chr(1040), balance_out_rub, -balance_out_rub)) AS net_rub
    FROM account_balance JOIN account_days USING (on_date, account_rk)
    WHERE char_type IN (chr(1040), chr(1055)) AND currency_code NOT IN ('810', '643')
    GROUP BY ALL
)
