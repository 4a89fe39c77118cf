-- Each ledger account's last-starting chart row.
SELECT ledger_account::VARCHAR AS ledger_account, chapter, section_number, ledger1_account
FROM md_ledger_account_s
QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
