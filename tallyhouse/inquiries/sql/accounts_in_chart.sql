-- uses: account_ledgers, latest_chart
SELECT data_actual_date, account_rk, ledger_account, chapter, section_number
FROM account_ledgers LEFT JOIN latest_chart USING (ledger_account)
