-- uses: valued_postings
SELECT oper_date, debet_account_rk, debet_amount, debet_rub FROM valued_postings
