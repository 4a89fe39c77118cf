-- uses: accepted_rows
SELECT cell['currency_cd'] AS currency_cd, cell['currency_name'] AS currency_name,
       cell['effective_from_date']::DATE AS effective_from_date, cell['effective_to_date']::DATE AS effective_to_date
FROM accepted_rows WHERE table_name = 'dict_currency'
