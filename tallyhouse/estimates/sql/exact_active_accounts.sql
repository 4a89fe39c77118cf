-- The numbers of active accounts that the sketches estimate.
-- uses: legs, latest_accounts
SELECT grain, strftime(date_trunc(grain, oper_date), '%Y-%m-%d') AS period_start, ledger_account, count(*) AS legs,
       count(DISTINCT account_rk) AS active_accounts
FROM legs LEFT JOIN latest_accounts USING (account_rk), (VALUES ('day'), ('week'), ('month')) grains(grain)
GROUP BY ALL
