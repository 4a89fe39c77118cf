-- uses: merged_rows
SELECT cell['chapter'] AS chapter, cell['chapter_name'] AS chapter_name, cell['section_number']::INT AS section_number,
       cell['section_name'] AS section_name, cell['subsection_name'] AS subsection_name,
       cell['ledger1_account']::INT AS ledger1_account, cell['ledger1_account_name'] AS ledger1_account_name,
       cell['ledger_account']::INT AS ledger_account, cell['ledger_account_name'] AS ledger_account_name,
       cell['characteristic'] AS characteristic, cell['is_resident']::INT AS is_resident,
       cell['is_reserve']::INT AS is_reserve, cell['is_reserved']::INT AS is_reserved, cell['is_loan']::INT AS is_loan,
       cell['is_reserved_assets']::INT AS is_reserved_assets, cell['is_overdue']::INT AS is_overdue,
       cell['is_interest']::INT AS is_interest, cell['pair_account'] AS pair_account,
       cell['start_date']::DATE AS start_date, cell['end_date']::DATE AS end_date, cell['is_rub_only']::INT AS is_rub_only,
       cell['min_term'] AS min_term, cell['min_term_measure'] AS min_term_measure, cell['max_term'] AS max_term,
       cell['max_term_measure'] AS max_term_measure, cell['ledger_acc_full_name_translit'] AS ledger_acc_full_name_translit,
       cell['is_revaluation'] AS is_revaluation, cell['is_correct'] AS is_correct
FROM merged_rows WHERE table_name = 'md_ledger_account_s'
