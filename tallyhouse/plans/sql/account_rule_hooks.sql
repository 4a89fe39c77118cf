-- uses: latest_accounts
SELECT account_rk, account_rk::VARCHAR AS account_key, account_number, side AS char_type,
       CASE WHEN regexp_full_match(currency_code, '\d{1,9}') THEN currency_code::INT END AS currency_number,
       timezone('UTC', data_actual_date::TIMESTAMP) AS valid_from,
       CASE WHEN NOT regexp_full_match(account_number, '\d{20}') THEN 'number_format'
            WHEN side NOT IN (chr(1040), chr(1055)) THEN 'known_side'
            WHEN data_actual_end_date < data_actual_date THEN 'date_order' END AS failed_rule,
       count(failed_rule) OVER () = 0 AS load_allowed
FROM (SELECT *, regexp_replace(upper(trim(char_type, ' ')), '^A$', chr(1040)) AS side FROM latest_accounts)
