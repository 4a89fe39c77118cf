SELECT data_actual_date, account_rk, currency_code,
       TRY_CAST(regexp_extract(currency_code, '^ *(-?\d+)(\.\d+)? *$', 1) AS HUGEINT)::VARCHAR AS normalized_code
FROM md_account_d
