-- uses: account_turnover
SELECT 'dm_account_turnover_f' AS table_name, unnest(['STARTED', 'COMPLETED']) AS status,
       'Turnover for 2018-01-01 to 2018-01-31' || unnest(['', '; ' || count(*) || ' rows written']) AS message,
       unnest([false, true]) AS is_timed
FROM account_turnover
