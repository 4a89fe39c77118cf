-- uses: form_101
SELECT ledger_account, characteristic AS char_type, balance_in_total::DECIMAL(38, 8) AS opening_rub, chapter FROM form_101
